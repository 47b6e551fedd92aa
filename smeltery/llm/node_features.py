"""DOM node features for the tree-based model: subtree density, flags, depth and sibling statistics."""

from operator import attrgetter

import numpy as np

from smeltery.llm.html_tree import NODE_FLAGS, Node
from smeltery.llm.tasks import lengths_to_offsets

_CONTENT_MASK = sum(NODE_FLAGS[name] for name in ("article_tag", "main_tag", "content"))
_BOILERPLATE_MASK = sum(
    NODE_FLAGS[name]
    for name in "aside_tag form_tag comment navigation advert notice side footer extra".split()
)
_HEADER_MASK = NODE_FLAGS["header_tag"] | NODE_FLAGS["header"]


def node_features(nodes: list[Node]) -> np.ndarray:
    """Return one feature row per node from ``parse_pages``. Features are computed per page and language-independent."""
    node_fields = map(
        attrgetter("parent", "depth", "end", "marks", "link_chars", "controls"), nodes
    )
    parent, depth, end, flags, own_link_chars, own_controls = (
        np.array(list(node_fields), np.int64).reshape(-1, 6).T
    )
    own_chars = np.array([len(node.text) for node in nodes], np.int64)
    index = np.arange(len(nodes))
    is_text = own_chars > 0
    root = np.maximum.accumulate(index * (depth == 0))

    def sum_subtree(values: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[end] - prefix_sums[index]

    def count_on_root_path(mask: np.ndarray) -> np.ndarray:
        return np.cumsum(mask - np.bincount(end[mask], minlength=len(nodes) + 1)[:-1])

    def sum_preceding(values: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[index] - prefix_sums[root]

    chars = sum_subtree(own_chars)
    blocks = sum_subtree(is_text)
    link_chars = sum_subtree(own_link_chars)
    non_link_chars = chars - link_chars
    link_density = link_chars / np.maximum(chars, 1)
    text_share = non_link_chars / np.maximum(non_link_chars[root], 1)
    avg_block_length = chars / np.maximum(blocks, 1)
    sibling_counts = np.bincount(parent, (depth > 0) & (chars > 0), len(nodes))[parent]
    max_child_chars = np.zeros(len(nodes), np.int64)
    np.maximum.at(max_child_chars, parent, non_link_chars * (depth > 0))

    is_title = flags & NODE_FLAGS["title"] > 0
    titles = sum_subtree(is_title)
    paragraphs = sum_subtree(flags & NODE_FLAGS["paragraph"] > 0)
    title_or_main_counts = sum_subtree(
        flags & (NODE_FLAGS["title"] | NODE_FLAGS["main_tag"]) > 0
    )
    # A class such as "has-sidebar" on a wrapper around the whole article does not make its contents boilerplate.
    is_boilerplate = (
        (flags & _BOILERPLATE_MASK > 0)
        & (flags & NODE_FLAGS["root"] == 0)
        & ((title_or_main_counts == 0) | (paragraphs == 0))
    )
    boilerplate_depth = count_on_root_path(is_boilerplate)
    is_content = (
        (flags & _CONTENT_MASK > 0)
        & (flags & NODE_FLAGS["root"] == 0)
        & (boilerplate_depth == 0)
    )
    is_article = is_content & (flags & NODE_FLAGS["article_tag"] > 0)
    clean_chars = sum_subtree((own_chars - own_link_chars) * (boilerplate_depth == 0))
    clean_share = clean_chars / np.maximum(clean_chars[root], 1)

    element = np.where(is_text, parent, index)
    container = parent[element]
    context_indices = (index, container, parent[container])
    features = [
        *(flags[element] & flag > 0 for flag in NODE_FLAGS.values()),
        *(
            count_on_root_path(flags & NODE_FLAGS[name] > 0)
            for name in ("list", "table", "figure", "form_tag", "comment")
        ),
        *(
            boilerplate_depth,
            count_on_root_path(flags & _HEADER_MASK > 0),
            count_on_root_path(is_content),
            count_on_root_path(is_article),
        ),
        *(
            sum_subtree(is_content),
            sum_subtree(is_content)[root],
            sum_subtree(is_article),
            sum_subtree(is_article)[root],
        ),
        *(titles[idx] for idx in (element, container, root)),
        *(
            sum_preceding(is_title),
            count_on_root_path(titles == 0),
            count_on_root_path(clean_share < 0.5),
        ),
        *(is_text, depth, chars, blocks, chars / (end - index)),
        *(sum_subtree(own_controls)[idx] for idx in (element, container)),
        *(
            values[idx]
            for values in (text_share, clean_share, link_density, avg_block_length)
            for idx in context_indices
        ),
        *(paragraphs[idx] / np.maximum(blocks[idx], 1) for idx in (element, container)),
        sibling_counts[element],
        non_link_chars / np.maximum(non_link_chars[parent], 1),
        (non_link_chars / np.maximum(max_child_chars[parent], 1))[element],
        sum_preceding(own_chars) / np.maximum(chars[root], 1),
    ]
    return np.array(features, np.float32).T.copy()

"""Main text extraction from web pages using boosted trees over DOM nodes.

The model predicts the log-odds that each node contains main text. Decoding then finds the most likely labelling of the
page that is consistent between ancestors and descendants. Pages are processed independently, so no shuffle is needed.
"""

from collections.abc import Sequence
from functools import cache
from math import inf

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm.boosting import BoostedTrees
from smeltery.llm.html_tree import Node, parse_pages
from smeltery.llm.node_features import node_features
from smeltery.llm.page_layouts import composed_page
from smeltery.llm.tasks import map_texts, sample_by_id
from smeltery.runtime import materialize

# Default limit on the number of labelled pages used for training.
DEFAULT_TRAINING_PAGES = 1_200


def fit_extractor(examples: Sequence[tuple[str, str]]) -> BoostedTrees:
    """Fit on (HTML, main text) pairs. A node is positive if a text block in its subtree is a line of the main text."""
    nodes = parse_pages([html for html, _ in examples])
    main_lines = [set(text.split("\n")) for _, text in examples]
    page_ids = np.cumsum([node.depth == 0 for node in nodes]) - 1
    is_main = [
        bool(node.text) and node.text in main_lines[page]
        for node, page in zip(nodes, page_ids, strict=True)
    ]
    main_cumsum = np.cumsum([0, *is_main])
    return BoostedTrees.fit(
        node_features(nodes),
        main_cumsum[[node.end for node in nodes]] > main_cumsum[:-1],
    )


@cache
def default_extractor(training_pages: int = DEFAULT_TRAINING_PAGES) -> BoostedTrees:
    """Train an extractor on synthetic pages with varied layouts, for use when no labelled data is available."""
    return fit_extractor([composed_page(seed) for seed in range(training_pages)])


def train_extractor(
    labelled_pages: DataFrame,
    html_column: str = "html",
    text_column: str = "text",
    training_pages: int = DEFAULT_TRAINING_PAGES,
) -> BoostedTrees:
    """Train on a deterministic sample of labelled pages, falling back to the default extractor if there are none.

    Rows with a null in either column are ignored. Rows are deduplicated so that duplicates cannot dominate the sample.
    """
    pairs = (
        labelled_pages.select(html_column, text_column).toDF("html", "text").dropna()
    )
    pairs = pairs.withColumn("id", F.xxhash64("html", "text"))
    ids = materialize(pairs.select("id").distinct())
    sampled = pairs.join(
        F.broadcast(sample_by_id(ids, training_pages, ids.count())), "id"
    ).dropDuplicates(["id"])
    examples = sorted(sampled.select("html", "text").collect())
    return fit_extractor(examples) if examples else default_extractor()


def decode(nodes: list[Node], log_odds: np.ndarray) -> list[bool]:
    """Select the nodes that maximize the total log-odds, subject to tree consistency constraints.

    A selected node's parent must be selected, and a selected element must have a selected child. A bottom-up pass
    computes each subtree's best score given that its root is selected, and a top-down pass recovers the selection.
    """
    scores = log_odds.tolist()
    gains = [0.0] * len(nodes)
    best_child = [(-inf, -1)] * len(nodes)
    for index in reversed(range(len(nodes))):
        node = nodes[index]
        if not node.text:
            scores[index] += gains[index] or best_child[index][0]
        if node.depth:
            gains[node.parent] += max(scores[index], 0)
            best_child[node.parent] = max(
                best_child[node.parent], (scores[index], index)
            )
    selected = []
    for index, node in enumerate(nodes):
        is_candidate = scores[index] > 0 or best_child[node.parent][1] == index
        selected.append(is_candidate and (not node.depth or selected[node.parent]))
    return selected


def predict_main_texts(pages: list[str], model: BoostedTrees) -> list[str]:
    """Return each page's selected text blocks in document order, joined by newlines."""
    nodes, page_blocks = parse_pages(pages), []
    for node, is_selected in zip(
        nodes, decode(nodes, model.log_odds(node_features(nodes))), strict=True
    ):
        if not node.depth:
            page_blocks.append([])
        elif is_selected and node.text:
            page_blocks[-1].append(node.text)
    return ["\n".join(blocks) for blocks in page_blocks]


def extract_main_text(
    pages: DataFrame, model: BoostedTrees, html_column: str = "html"
) -> DataFrame:
    """Add or replace a ``text`` column with the main text, excluding boilerplate such as menus, ads and comments.

    Pages are parsed in full, with no length or depth limit. Null or empty HTML, or a page with no main text, produces
    an empty string. Each input row produces one output row, regardless of its other columns.
    """
    broadcast_model = pages.sparkSession.sparkContext.broadcast(model)

    def extract(chunk: list[bytes]) -> list[str]:
        return predict_main_texts(
            [html.decode() for html in chunk], broadcast_model.value
        )

    return pages.withColumn(
        "text", map_texts(pages.sparkSession, html_column, extract, "string")
    )

"""Byte-level BPE primitives: pre-tokenization and rank-based byte pair merging."""

import heapq
import os
from base64 import b64decode
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex

from smeltery.llm.tasks import lengths_to_offsets

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern for the public byte-level rank files. Letter and digit classes follow the regex package's
# Unicode version, so other tokenizers may differ on recently added characters.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SPLITTER = regex.compile(SPLIT_PATTERN)
# Possible leading bytes of a UTF-8 whitespace character.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(33), 0xC2, 0xE1, 0xE2, 0xE3])

Ranks = dict[bytes, int]


def load_ranks(path: str | None = None) -> Ranks:
    """Load a ``.tiktoken`` rank file, defaulting to ``DEFAULT_RANK_FILE`` in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    return {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, file.read_bytes().splitlines())
    }


def pre_tokenize(texts: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Split UTF-8 texts and return the distinct pre-tokens, the pre-token index per position, and the count per text.

    With ``SPLIT_PATTERN``, a space before a non-whitespace character always starts a pre-token. Texts are first split
    at those spaces with vectorized operations, so the regex runs only once per distinct segment.
    """
    content = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    is_boundary = np.zeros(len(content) + 1, bool)
    spaces = np.flatnonzero(content[:-1] == ord(" "))
    is_boundary[text_offsets] = True
    is_boundary[
        spaces[~_MAY_START_SPACE[content[spaces + 1]] & ~is_boundary[spaces + 1]]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(content)
    )
    segments = segments.dictionary_encode()

    segment_words = pa.array(
        list(map(_SPLITTER.findall, segments.dictionary.to_numpy(False))),
        pa.list_(pa.binary()),
    )
    words = segment_words.values.dictionary_encode()
    word_indices = pa.ListArray.from_arrays(segment_words.offsets, words.indices).take(
        segments.indices
    )
    counts = np.diff(
        word_indices.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)]
    )
    return (
        words.dictionary.to_numpy(False).tolist(),
        word_indices.values.to_numpy(),
        counts,
    )


def encode_word(word: bytes, ranks: Ranks) -> list[int]:
    """Encode a word as token IDs by repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties.

    A heap of candidate merges keeps the running time close to linear for very long words.
    """
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    merges = [
        (ranks[pair], i, i + 2)
        for i in range(size - 1)
        if (pair := word[i : i + 2]) in ranks
    ]
    heapq.heapify(merges)
    while merges:
        _, start, end = heapq.heappop(merges)
        middle = next_start[start]
        if middle and next_start[middle] == end:
            next_start[start], next_start[middle], prev_start[end] = end, 0, start
            if start and (rank := ranks.get(word[prev_start[start] : end])) is not None:
                heapq.heappush(merges, (rank, prev_start[start], end))
            if (
                end < size
                and (rank := ranks.get(word[start : next_start[end]])) is not None
            ):
                heapq.heappush(merges, (rank, start, next_start[end]))
    return [
        ranks[word[start:end]] for start, end in enumerate(next_start[:size]) if end
    ]

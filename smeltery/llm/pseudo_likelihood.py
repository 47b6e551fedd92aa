"""Masked pseudo-likelihood scoring (Salazar et al., 2020) with a model trained on the corpus itself.

Each token is masked in turn and predicted from its left and right context. The softmax is class-factored: the network
predicts the token's class, and exact corpus counts give the token's probability within that class. Tokens that occur
fewer than two times in the corpus are out of vocabulary (OOV) and use a byte-level fallback, so every token is scored.

The token count table grows with the corpus. Its head (the most frequent tokens) is broadcast. Its tail stays in a
DataFrame, and each text is joined to the counts it needs for both training and scoring.

Training reads every document. Each task trains a network replica on its partition, and the weights are then averaged.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    chunks,
    map_batches,
    repartition_if_small,
    ship_library,
    to_utf8,
)
from smeltery.llm.tokens import Tokens, build_byte_class_table
from smeltery.llm.window_network import NO_TARGET, WindowNetwork
from smeltery.runtime import create_literal_df, materialize

# Caps the broadcast size: only this many of the most frequent tokens are broadcast. The remaining counts are joined.
DEFAULT_VOCABULARY_SIZE = 1 << 18

# A token is a run of letters and digits, or a run of other non-whitespace characters.
_TOKEN_BYTES = build_byte_class_table(rb"[a-z0-9\x80-\xff]", rb"\S")
# Frequent tokens get their own input symbol; the rest are bucketed by two-byte suffix. Symbol 0 pads text boundaries.
_OWN_SYMBOLS, _ENDINGS = 1024, 1024
_NETWORK = WindowNetwork(n_symbols=1 + _OWN_SYMBOLS + _ENDINGS, group_size=8)
# Likewise, the most frequent tokens get their own class, the rest share classes by suffix, and one class is for OOV.
_OWN_CLASSES = 32
_SPELLED = _NETWORK.n_classes - 1
_RUN_LENGTH, _RUNS_PER_BATCH = 64, 32

# An epoch hashes the texts into 32 buckets. Each phase trains on a bucket range at one learning rate, then averages the
# weights. Early phases are short so that the replicas align their hidden units before training independently for long.
_LOTS = 32
_PHASES = ((range(0, 1), 0.01), (range(1, 8), 0.005), (range(8, 32), 0.002))

_COUNT_TYPE = pa.struct({"key": pa.int64(), "uses": pa.int64()})
_SCORE_TYPE = pa.struct({"tokens": pa.int64(), "total": pa.float64()})


def _hash_tokens(tokens: Tokens) -> np.ndarray:
    """Hash each token to a key whose low bits encode its suffix bucket."""
    content = np.frombuffer(tokens.content, np.uint8)
    penultimate = content[np.maximum(tokens.ends - 2, tokens.starts)].astype(np.int64)
    return (
        tokens.hashes().view(np.int64) & -_ENDINGS
        | (penultimate * 37 + content[tokens.ends - 1]) & _ENDINGS - 1
    )


def _shared_classes(keys: np.ndarray) -> np.ndarray:
    return _OWN_CLASSES + keys % _ENDINGS % (_SPELLED - _OWN_CLASSES)


@dataclass(frozen=True)
class Vocabulary:
    """Head token keys and counts in descending count order, byte counts, and per-class totals for the tail."""

    keys: np.ndarray
    counts: np.ndarray
    byte_counts: np.ndarray
    tail_totals: np.ndarray

    @cached_property
    def index(self) -> pd.Index:
        """Key-to-rank index. Missing keys map to -1, so rank-indexed arrays end with the entry for unknown tokens."""
        return pd.Index(self.keys)

    @cached_property
    def classes(self) -> np.ndarray:
        """The class of each rank."""
        ranks = np.arange(len(self.keys))
        return np.append(
            np.where(ranks < _OWN_CLASSES, ranks, _shared_classes(self.keys)), _SPELLED
        ).astype(np.int8)

    @cached_property
    def class_counts(self) -> np.ndarray:
        """Total occurrences of in-vocabulary tokens per class, across both head and tail."""
        return (
            np.bincount(self.classes[:-1], self.counts, _NETWORK.n_classes)
            + self.tail_totals
        )

    @cached_property
    def _log_shares(self) -> np.ndarray:
        return np.append(np.log(self.counts / self.class_counts[self.classes[:-1]]), 0)

    def within_class(self, stream: "_Stream") -> np.ndarray:
        """Return each token's log-probability given its class. OOV tokens are scored as bytes plus a trailing space."""
        tokens = stream.tokens
        byte_log_probs = np.log((self.byte_counts + 1) / (self.byte_counts + 1).sum())
        log_probs = self._log_shares[stream.ranks]
        oov_indices = np.flatnonzero(stream.classes == _SPELLED)
        log_probs[stream.in_tail] = np.log(
            stream.tail_uses / self.class_counts[stream.classes[stream.in_tail]]
        )
        oov_bytes = np.frombuffer(
            b" ".join([*tokens.spell(oov_indices), b""]), np.uint8
        )
        token_indices = np.repeat(
            oov_indices, tokens.ends[oov_indices] - tokens.starts[oov_indices] + 1
        )
        return log_probs + np.bincount(
            token_indices, byte_log_probs[oov_bytes], len(log_probs)
        )


class _Stream:
    """Tokens of several texts, concatenated with padding and split into fixed-length sequences for the network.

    ``tail`` holds the counts these texts need that are not in the head. It may be unordered and contain duplicates.
    """

    def __init__(
        self, texts: list[bytes], vocabulary: Vocabulary, tail: pa.StructArray
    ):
        self.tokens = Tokens.of(texts, _TOKEN_BYTES)
        radius = _NETWORK.radius
        keys = _hash_tokens(self.tokens)
        self.ranks = vocabulary.index.get_indexer(keys)
        non_head_indices = np.flatnonzero(self.ranks < 0)
        tail_keys, first_indices = np.unique(
            tail.field("key").to_numpy(), return_index=True
        )
        tail_indices = pd.Index(tail_keys).get_indexer(keys[non_head_indices])
        self.in_tail = non_head_indices[tail_indices >= 0]
        self.tail_uses = tail.field("uses").to_numpy()[
            first_indices[tail_indices[tail_indices >= 0]]
        ]
        self.classes = vocabulary.classes[self.ranks]
        self.classes[self.in_tail] = _shared_classes(keys[self.in_tail])

        self.text_of = np.repeat(np.arange(len(texts)), np.diff(self.tokens.bounds))
        self.places = np.arange(len(keys)) + radius * self.text_of
        self.n_runs = (len(keys) + radius * len(texts)) // _RUN_LENGTH + 1

        symbols = np.zeros(self.n_runs * _RUN_LENGTH + 2 * radius, np.int64)
        is_frequent = (self.ranks >= 0) & (self.ranks < _OWN_SYMBOLS)
        symbols[radius:][self.places] = 1 + np.where(
            is_frequent, self.ranks, _OWN_SYMBOLS + (keys & _ENDINGS - 1)
        )
        targets = np.full(self.n_runs * _RUN_LENGTH, NO_TARGET, np.int8)
        targets[self.places] = self.classes
        self._symbols = sliding_window_view(symbols, _RUN_LENGTH + 2 * radius)[
            ::_RUN_LENGTH
        ]
        self._targets = targets.reshape(-1, _RUN_LENGTH)

    def batches(self, order: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for offset in range(0, len(order), _RUNS_PER_BATCH):
            indices = order[offset : offset + _RUNS_PER_BATCH]
            yield self._symbols[indices], self._targets[indices]


def _compute_log_likelihoods(
    vocabulary: Vocabulary,
    weights: np.ndarray,
    texts: list[bytes],
    tail: pa.StructArray,
) -> list[tuple[int, float]]:
    stream = _Stream(texts, vocabulary, tail)
    batches = stream.batches(np.arange(stream.n_runs))
    class_log_probs = np.concatenate(
        [_NETWORK.log_probabilities(weights, *batch) for batch in batches]
    )
    token_log_probs = class_log_probs.take(stream.places) + vocabulary.within_class(
        stream
    )
    totals = np.bincount(stream.text_of, token_log_probs, len(texts))
    return list(
        zip(np.diff(stream.tokens.bounds).tolist(), totals.tolist(), strict=True)
    )


@dataclass(frozen=True)
class MaskedModel:
    """A vocabulary, trained window network weights, and optional tail counts (columns ``key`` and ``uses``).

    The tail is materialized in scratch space and is only valid until that space is cleaned up.
    """

    vocabulary: Vocabulary
    weights: np.ndarray
    tail: DataFrame | None

    def scores(self, texts: list[bytes]) -> list[tuple[int, float]]:
        """Return the token count and the sum of conditional token log-probabilities for each text.

        Reading the tail triggers a Spark job, so do not call this inside a task.
        """
        tail_counts = []
        if self.tail is not None:
            keys = np.setdiff1d(
                _hash_tokens(Tokens.of(texts, _TOKEN_BYTES)), self.vocabulary.keys
            )
            lookup_keys = create_literal_df(
                self.tail.sparkSession, zip(keys.tolist()), "key long"
            )
            tail_counts = (
                self.tail.join(lookup_keys, "key", "left_semi").toArrow().to_pylist()
            )
        return _compute_log_likelihoods(
            self.vocabulary, self.weights, texts, pa.array(tail_counts, _COUNT_TYPE)
        )


def _count(batches: Batches) -> Iterator[tuple]:
    for chunk in chunks(batches, limit=4 * CHUNK_BYTES):
        tokens = Tokens.of(chunk["text"].to_pylist(), _TOKEN_BYTES)
        keys, token_counts = np.unique(_hash_tokens(tokens), return_counts=True)
        yield np.zeros(len(keys), bool), keys, token_counts
        byte_counts = np.bincount(
            np.frombuffer(tokens.content, np.uint8), minlength=256
        )
        byte_counts[ord(" ")] = len(tokens.starts)
        yield np.ones(256, bool), np.arange(256), byte_counts


def _get_top_tokens(counts: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` tokens. Prefilter by log2 count, as a limit sends each partition's top rows to one task."""
    log_count = F.floor(F.log2("uses"))
    histogram = dict(counts.groupBy(log_count).count().collect())
    cutoffs = [
        cutoff
        for cutoff in histogram
        if sum(n for bucket, n in histogram.items() if bucket >= cutoff) >= k
    ]
    return (
        counts.where(log_count >= max(cutoffs, default=0))
        .orderBy(F.desc("uses"), "key")
        .limit(k)
    )


def _build_vocabulary(
    texts: DataFrame, head_size: int
) -> tuple[Vocabulary, DataFrame | None]:
    """Count all tokens and split them into the ``head_size`` most frequent and a tail, if any remain.

    Tokens that occur only once are excluded so that the network learns the OOV rate.
    """
    partials = map_batches(texts, _count, "is_byte boolean, key long, uses long")
    counts = materialize(
        partials.groupBy("is_byte", "key")
        .agg(F.sum("uses").alias("uses"))
        .where(F.col("uses") > 1)
    )
    tail = counts.where(~F.col("is_byte")).select("key", "uses")
    head_keys, head_counts = (
        column.to_numpy()
        for column in _get_top_tokens(tail, head_size).toArrow().columns
    )
    if len(head_keys):
        min_count = int(head_counts[-1])
        last_key = int(head_keys[-1])
        tail = tail.where(
            (F.col("uses") < min_count)
            | (F.col("uses") == min_count) & (F.col("key") > last_key)
        )
    by_suffix = (
        tail.groupBy(F.pmod("key", F.lit(_ENDINGS))).agg(F.sum("uses")).toArrow()
    )
    tail_totals = np.bincount(
        _shared_classes(by_suffix[0].to_numpy()),
        by_suffix[1].to_numpy(),
        _NETWORK.n_classes,
    )
    byte_table = counts.where("is_byte").toArrow()
    byte_counts = np.bincount(
        byte_table["key"].to_numpy(), byte_table["uses"].to_numpy(), 256
    )
    return Vocabulary(head_keys, head_counts, byte_counts, tail_totals), (
        tail if len(by_suffix) else None
    )


def _extract_tail_keys(vocabulary: Broadcast, batches: Batches) -> Iterator[tuple]:
    for chunk in chunks(batches):
        tokens = Tokens.of(chunk["text"].to_pylist(), _TOKEN_BYTES)
        keys = _hash_tokens(tokens)
        non_head_indices = np.flatnonzero(vocabulary.value.index.get_indexer(keys) < 0)
        digests = chunk["digest"].to_numpy()[
            np.searchsorted(tokens.bounds, non_head_indices, "right") - 1
        ]
        pairs = pd.DataFrame(
            {"digest": digests, "key": keys[non_head_indices]}
        ).drop_duplicates()
        yield pairs["digest"].to_numpy(), pairs["key"].to_numpy()


def _get_tail_counts_by_text(
    texts: DataFrame, vocabulary: Broadcast, tail: DataFrame | None
) -> DataFrame | None:
    """Group the tail counts each text needs by its digest. Texts with the same digest simply share a list."""
    if tail is None:
        return None
    hashed_texts = texts.withColumn("digest", F.xxhash64("text"))
    lookup_keys = map_batches(
        hashed_texts, partial(_extract_tail_keys, vocabulary), "digest long, key long"
    )
    by_digest = lookup_keys.join(tail, "key").groupBy("digest")
    return materialize(
        by_digest.agg(F.collect_set(F.struct("key", "uses")).alias("tail"))
    )


def _join_tail_counts(
    df: DataFrame, text: Column, text_tails: DataFrame | None, output_column: str
) -> DataFrame:
    """Add each text's list of tail counts, or null. The lists grow with the corpus, so they are never broadcast."""
    if text_tails is None:
        return df.withColumn(
            output_column, F.lit(None).cast("array<struct<key: long, uses: long>>")
        )
    digest_column = f"{output_column}_digest"
    lookup = text_tails.toDF(digest_column, output_column).hint("merge")
    return df.join(lookup, F.xxhash64(text) == F.col(digest_column), "left").drop(
        digest_column
    )


def _train_replica(
    vocabulary: Broadcast, start: np.ndarray, rate: float, batches: Batches
) -> Iterator[tuple]:
    rng = np.random.default_rng(0)
    head = vocabulary.value
    streams = (
        _Stream(chunk["text"].to_pylist(), head, chunk["tail"].flatten())
        for chunk in chunks(batches)
    )
    shuffled = (
        batch
        for stream in streams
        for batch in stream.batches(rng.permutation(stream.n_runs))
    )
    weights, n_seen = _NETWORK.train(start, shuffled, rate)
    if n_seen:
        yield np.arange(len(weights)), weights, np.full(len(weights), n_seen)


def _train(
    docs: DataFrame, text_column: str, epochs: int, head_size: int
) -> tuple[MaskedModel, DataFrame | None]:
    texts = docs.select(to_utf8(text_column).alias("text"))
    vocabulary, tail = _build_vocabulary(texts, head_size)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    lookup = _get_tail_counts_by_text(texts, broadcast_vocab, tail)
    weights = _NETWORK.initial_weights(vocabulary.class_counts)
    for buckets, rate in _PHASES * epochs:
        phase_texts = texts.where(
            F.pmod(F.xxhash64("text"), F.lit(_LOTS)).between(buckets[0], buckets[-1])
        )
        tails = (
            None
            if lookup is None
            else lookup.where(
                F.pmod("digest", F.lit(_LOTS)).between(buckets[0], buckets[-1])
            )
        )
        train = partial(_train_replica, broadcast_vocab, weights, rate)
        phase_texts = _join_tail_counts(phase_texts, F.col("text"), tails, "tail")
        replicas = map_batches(
            phase_texts, train, "place long, weight double, seen long"
        )
        mean_weights = (
            replicas.groupBy("place")
            .agg(F.sum(F.col("weight") * F.col("seen")) / F.sum("seen"))
            .toArrow()
        )
        if len(mean_weights):
            weights = mean_weights.sort_by("place")[1].to_numpy().astype(np.float32)
    return MaskedModel(vocabulary, weights, tail), lookup


def train_masked_model(
    docs: DataFrame,
    text_column: str = "text",
    epochs: int = 1,
    vocabulary_size: int = DEFAULT_VOCABULARY_SIZE,
) -> MaskedModel:
    """Count every token in the corpus and train the network on each one once per epoch.

    Counts are kept for all repeated tokens: the top ``vocabulary_size`` are broadcast and the rest are joined.
    Rows are not deduplicated. With an empty corpus, every token falls back to a uniform byte distribution. The
    weights vary slightly with the input partitioning.
    """
    return _train(docs, text_column, epochs, vocabulary_size)[0]


def _with_scores(
    docs: DataFrame,
    text_column: str,
    vocabulary: Broadcast,
    weights: np.ndarray,
    text_tails: DataFrame | None,
) -> DataFrame:
    def score_batch(texts: pa.Array, tails: pa.Array) -> pa.Array:
        text_chunks = chunks([pa.record_batch({"text": texts, "tail": tails})])
        inputs = (
            (chunk["text"].to_pylist(), chunk["tail"].flatten())
            for chunk in text_chunks
        )
        return pa.array(
            [
                score
                for args in inputs
                for score in _compute_log_likelihoods(vocabulary.value, weights, *args)
            ],
            _SCORE_TYPE,
        )

    ship_library(docs.sparkSession)
    text = to_utf8(text_column)
    tail_column = f"tail_{uuid.uuid4().hex}"
    score = F.arrow_udf(score_batch, "struct<tokens: long, total: double>")(
        text, F.col(tail_column)
    )
    perplexity = F.exp(F.try_divide(-score["total"], score["tokens"]))
    score_columns = {
        "n_tokens": score["tokens"],
        "log_likelihood": score["total"],
        "pseudo_perplexity": perplexity,
    }
    return (
        _join_tail_counts(docs, text, text_tails, tail_column)
        .withColumns(score_columns)
        .drop(tail_column)
    )


def score_texts(
    docs: DataFrame, model: MaskedModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace the ``n_tokens``, ``log_likelihood`` (summed over tokens) and ``pseudo_perplexity`` columns.

    Every token is scored, and each input row produces one output row. A null or empty text has no tokens, a
    log-likelihood of zero and a null perplexity. There is no shuffle unless the model has a tail. In that case the
    texts are read eagerly to look up their counts and read again for the join, so the input must be deterministic.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(model.vocabulary)
    text_tails = _get_tail_counts_by_text(
        docs.select(to_utf8(text_column).alias("text")), broadcast_vocab, model.tail
    )
    return _with_scores(docs, text_column, broadcast_vocab, model.weights, text_tails)


def train_and_score(
    docs: DataFrame,
    text_column: str = "text",
    epochs: int = 1,
    vocabulary_size: int = DEFAULT_VOCABULARY_SIZE,
) -> DataFrame:
    """Combine ``train_masked_model`` and ``score_texts`` on the same documents, looking up tail counts only once."""
    model, text_tails = _train(docs, text_column, epochs, vocabulary_size)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(model.vocabulary)
    return _with_scores(
        repartition_if_small(docs),
        text_column,
        broadcast_vocab,
        model.weights,
        text_tails,
    )

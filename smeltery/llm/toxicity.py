"""Toxicity classification based on compression distance.

One zstandard dictionary is trained on toxic text and one on non-toxic text. Each document is split into short windows
that are compressed with both. A window is flagged if the toxic dictionary saves at least a calibrated number of extra
bytes. The flags are compared with the per-class flag rates, and logistic regression maps the result to a probability.

The built-in zstandard trainer selects frequent substrings, which are the same for both classes. The dictionaries here
instead contain n-grams that are frequent in one class and rare in the other.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import compress
from math import asinh, comb, log

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.tasks import (
    map_texts,
    lengths_to_offsets,
    sample_by_id,
    select_id_and_text,
)
from smeltery.llm.tokens import Tokens, build_byte_class_table, mix_hashes
from smeltery.runtime import materialize

# Training sample limits: the maximum number of toxic rows (doubled for non-toxic rows) and the maximum bytes per row.
DEFAULT_SAMPLE_ROWS = 2_000
DEFAULT_SAMPLE_ROW_BYTES = 32_768

# Texts scoring at or above this threshold are classified as toxic.
TOXICITY_THRESHOLD = 0.5

# The compressor's minimum match length, and therefore the length of the dictionary n-grams.
_NGRAM_BYTES = 6
# Below 64 bytes zstandard stores literals uncompressed, so compressed sizes differ only by dictionary matches.
_WINDOW_BYTES = 48
# Padding around each window. The two distinct runs in the prefix force zstandard to compress the block, with the same
# coding tables regardless of other matches. The suffix allows a match to extend to the end of the window.
_LEAD, _TAIL = b"\1" * 24 + b"\2\3" * 6, b"\4\5\6"

# The minimum frequency ratio and log-likelihood ratio (in nats) for an n-gram to be distinctive of a class.
_MIN_LIFT, _MIN_EVIDENCE = 12, 11

_LETTERS = bytes(
    value if value > 127 or chr(value).isalnum() else 32 for value in range(256)
)
_UTF8_LEAD_BYTES = bytes(range(0xC2, 0xE0))
_WORD_BYTES = build_byte_class_table(rb"[^ ]")


def _normalize_text(text: bytes) -> bytes:
    """Lowercase the text and pad each word with spaces. Two-byte UTF-8 characters are reduced to one byte."""
    return (
        b" "
        + b"  ".join(
            text.decode().lower().encode().translate(_LETTERS, _UTF8_LEAD_BYTES).split()
        )
        + b"  "
    )


def _deduplicate_lines(text: bytes) -> bytes:
    return b"\n".join(dict.fromkeys(text.decode().lower().encode().splitlines()))


def _extract_ngrams(word: bytes) -> list[bytes]:
    padded = b" " + word + (b"  " if len(word) == _NGRAM_BYTES - 3 else b" ")
    return [
        padded[start : start + _NGRAM_BYTES]
        for start in range(len(padded) - _NGRAM_BYTES + 1)
    ]


def _count_words(texts: Iterable[bytes]) -> Counter:
    """Count words in unseen contexts. Skip duplicate lines and near-duplicate texts to avoid inflating the counts."""
    word_counts = Counter()
    seen = np.zeros(1 << 25, bool)
    for text in texts:
        words = Tokens.of([_normalize_text(_deduplicate_lines(text))], _WORD_BYTES)
        hashes = np.pad(words.hashes(), 1)
        contexts = mix_hashes(
            mix_hashes(mix_hashes(hashes[:-2]) + hashes[1:-1]) + hashes[2:]
        ) % np.uint64(len(seen))
        is_new = ~seen[contexts]
        seen[contexts] = True
        if 2 * is_new.sum() > len(is_new):
            word_counts.update(compress(words.content.split(), is_new.tolist()))
    return word_counts


def _count_ngrams(word_counts: Counter) -> Counter:
    ngram_counts = Counter()
    for word, count in word_counts.items():
        for ngram in _extract_ngrams(word):
            ngram_counts[ngram] += count
    return ngram_counts


def _select_distinctive_ngrams(target: Counter, background: Counter) -> set[bytes]:
    """Return the n-grams that are strongly overrepresented in ``target``, using a likelihood-ratio test."""
    prior = (target.total() + 1) / (target.total() + background.total() + 2)

    def log_likelihood_ratio(n: int, n_other: int) -> float:
        return n * log(n / (n + n_other) / prior) + (
            n_other and n_other * log(n_other / (n + n_other) / (1 - prior))
        )

    min_ratio = _MIN_LIFT * prior / (1 - prior)
    candidates = (
        ngram
        for ngram, count in target.items()
        if count >= min_ratio * background[ngram]
    )
    return {
        ngram
        for ngram in candidates
        if log_likelihood_ratio(target[ngram], background[ngram]) >= _MIN_EVIDENCE
    }


def _find_hard_negative_ngrams(
    toxic: set[bytes], toxic_words: Counter, nontoxic_words: Counter
) -> Iterator[set[bytes]]:
    """For each non-toxic word containing a toxic n-gram, yield the n-grams that distinguish it from toxic words."""
    class_ratio = toxic_words.total() / max(nontoxic_words.total(), 1)
    matches = [
        word
        for word in toxic_words.keys() | nontoxic_words.keys()
        if not toxic.isdisjoint(_extract_ngrams(word))
    ]
    hard_negatives = {
        word
        for word in matches
        if toxic_words[word] + 1 < 3 * class_ratio * (nontoxic_words[word] - 1)
    }
    excluded_ngrams = {
        ngram
        for word in matches
        if word not in hard_negatives
        for ngram in _extract_ngrams(word)
    }
    return filter(
        None,
        (
            set(_extract_ngrams(word)) - excluded_ngrams - toxic
            for word in hard_negatives
        ),
    )


def train_dictionaries(
    toxic_texts: Iterable[bytes], nontoxic_texts: Iterable[bytes]
) -> tuple[bytes, bytes]:
    """Return the raw contents of the toxic and non-toxic dictionaries.

    The non-toxic dictionary also covers hard negatives: harmless words that the toxic dictionary would match.
    """
    toxic_words = _count_words(toxic_texts)
    nontoxic_words = _count_words(nontoxic_texts)
    toxic_counts = _count_ngrams(toxic_words)
    nontoxic_counts = _count_ngrams(nontoxic_words)
    toxic = _select_distinctive_ngrams(toxic_counts, nontoxic_counts)
    nontoxic = _select_distinctive_ngrams(nontoxic_counts, toxic_counts)
    for candidates in _find_hard_negative_ngrams(toxic, toxic_words, nontoxic_words):
        nontoxic.add(min(sorted(candidates), key=nontoxic_counts.get))
    return tuple(
        b"\0".join([bytes(8), *sorted(ngrams), bytes(16)])
        for ngrams in (toxic, nontoxic)
    )


def _compressed_lengths(windows: list[bytes], dict_content: bytes) -> np.ndarray:
    size_log = max(len(dict_content).bit_length() + 1, 10)
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=_NGRAM_BYTES,
        search_log=5,
        window_log=size_log,
        hash_log=size_log,
        chain_log=size_log,
    )
    dictionary = zstandard.ZstdCompressionDict(
        dict_content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    )
    return np.fromiter(
        map(len, map(compressor.compress, windows)), np.int32, len(windows)
    )


def window_savings(
    texts: list[bytes], toxic_dict: bytes, nontoxic_dict: bytes
) -> list[np.ndarray]:
    """Return each text's per-window byte savings from using the toxic dictionary instead of the non-toxic one."""
    normalized = [_normalize_text(text) for text in texts]
    window_starts = [range(0, len(text), _WINDOW_BYTES) for text in normalized]
    windows = [
        _LEAD + text[start : start + _WINDOW_BYTES + _NGRAM_BYTES - 1] + _TAIL
        for text, starts in zip(normalized, window_starts, strict=True)
        for start in starts
    ]
    savings = _compressed_lengths(windows, nontoxic_dict) - _compressed_lengths(
        windows, toxic_dict
    )
    return np.split(
        savings, lengths_to_offsets([len(starts) for starts in window_starts])[1:]
    )[:-1]


@dataclass(frozen=True)
class FlagRule:
    """The byte savings threshold for flagging a window, with the flag rates of non-toxic and toxic windows."""

    threshold: int
    ordinary_rate: float
    toxic_rate: float

    @classmethod
    def measured(
        cls, threshold: int, savings: list[np.ndarray], labels: np.ndarray
    ) -> "FlagRule":
        """Estimate the flag rate of each class. The rates are smoothed so that neither is 0 or 1."""
        counts = np.array(
            [(np.count_nonzero(saved >= threshold), len(saved)) for saved in savings]
        ).reshape(-1, 2)
        totals = (counts[labels == label].sum(axis=0) for label in (0, 1))
        return cls(
            threshold,
            *((n_flagged + 1) / (n_windows + 2) for n_flagged, n_windows in totals),
        )

    def _log_ratio(self, flags: np.ndarray) -> float:
        """Return the log-likelihood ratio for the whole text, or any one contiguous span of it, being toxic.

        The ratio is averaged over all spans, so isolated false positives in a long non-toxic text do not accumulate.
        """
        positive_lr = self.toxic_rate / self.ordinary_rate
        negative_lr = (1 - self.toxic_rate) / (1 - self.ordinary_rate)
        cumulative_llr = np.concatenate(
            [[0], np.cumsum(np.where(flags, log(positive_lr), log(negative_lr)))]
        )
        log_span_sum = np.logaddexp.reduce(
            cumulative_llr[1:] + np.logaddexp.accumulate(-cumulative_llr[:-1])
        )
        return np.logaddexp(
            cumulative_llr[-1], log_span_sum - log(comb(len(cumulative_llr), 2))
        )

    def evidence(self, savings: list[np.ndarray]) -> np.ndarray:
        """Build a feature vector per text. Texts with no flagged windows get the same vector regardless of length."""
        features = np.zeros((len(savings), 4))
        features[:, 0] = 1
        for row, saved in zip(features, savings, strict=True):
            if n_flagged := np.count_nonzero(flags := saved >= self.threshold):
                row[1:] = 1, 1 / n_flagged, asinh(self._log_ratio(flags))
        return features


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_logistic_curve(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit logistic regression by Newton's method and return (loss, coefficients). With no data, predict non-toxic."""
    prior, l2_penalty = np.array([-3.0, 0, 0, 0]), 0.1
    coefficients = np.zeros(len(prior))
    for _ in range(25):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (labels - probs)) - l2_penalty * (
            coefficients - prior
        )
        hessian = (
            features.T * (weights * probs * (1 - probs))
        ) @ features + l2_penalty * np.eye(len(prior))
        coefficients += np.linalg.solve(hessian, gradient)
    return (
        weights @ np.logaddexp(0, (1 - 2 * labels) * (features @ coefficients)),
        coefficients,
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier: both dictionaries, the window flagging rule and the logistic regression coefficients."""

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    rule: FlagRule
    coefficients: np.ndarray

    @classmethod
    def fit(
        cls, texts: list[bytes], labels: np.ndarray, weights: np.ndarray
    ) -> "ToxicityModel":
        """Train the dictionaries, then select the flag threshold with the lowest log loss."""
        dictionaries = train_dictionaries(
            compress(texts, labels == 1), compress(texts, labels == 0)
        )
        batches = (texts[start : start + 256] for start in range(0, len(texts), 256))
        savings = [
            saved for batch in batches for saved in window_savings(batch, *dictionaries)
        ]
        rules = [
            FlagRule.measured(threshold, savings, labels)
            for threshold in range(1, _NGRAM_BYTES)
        ]
        fit_results = {
            rule: _fit_logistic_curve(rule.evidence(savings), labels, weights)
            for rule in rules
        }
        best_rule = min(rules, key=lambda rule: fit_results[rule][0])
        return cls(*dictionaries, best_rule, fit_results[best_rule][1])

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        savings = window_savings(texts, self.toxic_dictionary, self.ordinary_dictionary)
        return _sigmoid(self.rule.evidence(savings) @ self.coefficients)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    sample_rows: int = DEFAULT_SAMPLE_ROWS,
    sample_row_bytes: int = DEFAULT_SAMPLE_ROW_BYTES,
) -> ToxicityModel:
    """Train on a deterministic sample of the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    The sample has at most ``sample_rows`` toxic documents and twice as many non-toxic ones, none longer than
    ``sample_row_bytes``. Sample weights restore the class distribution. Null ids and labels are ignored, an id with
    both labels counts as toxic, and duplicate ids use the lexicographically greatest text. With no training examples,
    the model classifies everything as non-toxic.
    """
    doc_labels = labels.filter(F.col("toxic").isin(0, 1)).select(
        F.col(id_column).alias("id"), F.col("toxic").cast("int")
    )
    doc_labels = doc_labels.groupBy("id").agg(F.max("toxic").alias("toxic"))
    doc_labels = materialize(
        doc_labels.join(docs.select(F.col(id_column).alias("id")), "id", "left_semi")
    )
    class_sizes = dict(doc_labels.groupBy("toxic").count().collect())

    def sample_class(label: int, max_rows: int) -> DataFrame:
        return sample_by_id(
            doc_labels.filter(F.col("toxic") == label),
            max_rows,
            class_sizes.get(label, 0),
        )

    sampled_ids = sample_class(1, sample_rows).unionByName(
        sample_class(0, 2 * sample_rows)
    )
    sample = select_id_and_text(docs, id_column, text_column).join(
        F.broadcast(sampled_ids), "id"
    )
    sample = sample.groupBy("id", "toxic").agg(F.max("text").alias("text"))
    sample = sample.filter(F.length("text") <= sample_row_bytes).toArrow().sort_by("id")
    targets = sample["toxic"].to_numpy()
    weights = np.array(
        [
            class_sizes.get(label, 0) / max((targets == label).sum(), 1)
            for label in (0, 1)
        ]
    )[targets]
    return ToxicityModel.fit(
        sample["text"].to_pylist(),
        targets,
        weights * len(targets) / max(weights.sum(), 1),
    )


def _score(docs: DataFrame, model: ToxicityModel, text_column: str) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        docs.sparkSession,
        text_column,
        lambda texts: broadcast_model.value.scores(texts),
        "double",
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace the ``score`` column with the probability that the text is toxic.

    The score depends only on the text, which is neither truncated nor deduplicated by line. Null or empty text scores
    the same as any text with no flagged windows. Returns one row per input row and requires no shuffle.
    """
    return docs.withColumn("score", _score(docs, model, text_column))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return the rows whose ``score_toxicity`` score is below ``threshold``, preserving all columns."""
    return docs.filter(_score(docs, model, text_column) < threshold)

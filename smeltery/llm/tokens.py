"""Vectorised tokenization and token hashing for batches of texts, using array operations on their bytes."""

import re
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

from smeltery.llm.tasks import lengths_to_offsets

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def build_byte_class_table(*patterns: bytes) -> bytes:
    """Map each byte value to the 1-based index of the first matching regex. Unmatched bytes (separators) map to 0."""
    indexed = list(enumerate(patterns, 1))
    return bytes(
        next((i for i, pattern in indexed if re.match(pattern, bytes([value]))), 0)
        for value in range(256)
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit values."""
    mixed = hashes * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed * _HASH_MULTIPLIER


@dataclass(frozen=True)
class Tokens:
    """The tokens of a batch of texts. Text ``i`` covers the token indices ``bounds[i]:bounds[i + 1]``."""

    content: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], class_table: bytes) -> "Tokens":
        """Lowercase A to Z and tokenize into runs of same-class bytes. The space character must be a separator."""
        content = b" ".join([b"", *texts, b" " * 16]).lower()
        byte_classes = np.frombuffer(content.translate(class_table), np.uint8)
        run_starts = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
        token_runs = np.flatnonzero(byte_classes[run_starts])
        starts = run_starts[token_runs]
        bounds = np.searchsorted(
            starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        return cls(content, starts, run_starts[token_runs + 1], bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every token. Tokens of up to 16 bytes are read as one or two machine words."""
        words = np.ndarray(len(self.content) - 7, "<u8", self.content, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix_hashes(
            words[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        over_8_bytes = np.flatnonzero(lengths > 8)
        second_words = (
            words[self.starts[over_8_bytes] + 8]
            & _LOW_BYTE_MASKS[np.minimum(lengths[over_8_bytes] - 8, 8)]
        )
        hashes[over_8_bytes] = mix_hashes(hashes[over_8_bytes] + second_words)
        over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
        hashes[over_16_bytes] = np.fromiter(
            map(xxh3_64_intdigest, self.spell(over_16_bytes)), np.uint64
        )
        return hashes

    def spell(self, indices: np.ndarray | slice) -> list[bytes]:
        """Return the bytes of the tokens at ``indices``."""
        spans = zip(
            self.starts[indices].tolist(), self.ends[indices].tolist(), strict=True
        )
        return [self.content[start:end] for start, end in spans]

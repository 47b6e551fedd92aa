"""Compact binary encodings for long lists of small integers or short words that are expensive to shuffle as rows."""

from collections.abc import Iterable

import numpy as np
import zstandard

# Safe as a terminator because this byte never occurs in valid UTF-8.
_WORD_END = b"\xff"


def pack_numbers(numbers: Iterable[int]) -> bytes:
    """Compress unsigned 32-bit integers as varints grouped by byte position, least significant seven bits first."""
    remaining = np.asarray(numbers, np.uint32)
    planes = [len(remaining).to_bytes(4)]
    while len(remaining):
        has_more = remaining > 127
        planes.append(
            (remaining.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7).tobytes()
        )
        remaining = remaining[has_more] >> 7
    return zstandard.compress(b"".join(planes), 1)


def unpack_numbers(packed: bytes) -> np.ndarray:
    """Decode the output of ``pack_numbers``."""
    payload = zstandard.decompress(packed)
    numbers = np.zeros(int.from_bytes(payload[:4]), np.int64)
    planes = np.frombuffer(payload, np.uint8, offset=4)
    pending_indices = np.arange(len(numbers))
    shift = 0
    while len(pending_indices):
        plane, planes = np.split(planes, [len(pending_indices)])
        numbers[pending_indices] |= (plane & 127).astype(np.int64) << shift
        pending_indices = pending_indices[plane > 127]
        shift = shift + 7
    return numbers


def pack_words(words: Iterable[bytes]) -> bytes:
    """Compress UTF-8 words."""
    return zstandard.compress(_WORD_END.join([*words, b""]))


def unpack_words(packed: bytes) -> list[bytes]:
    """Decode the output of ``pack_words``."""
    return zstandard.decompress(packed).split(_WORD_END)[:-1]

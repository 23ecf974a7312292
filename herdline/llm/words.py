"""Vectorized word tokenization for batches of texts, avoiding per-word Python overhead."""

import string
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from herdline.runtime.tasks import runs_in_tasks

_SPACE = ord(" ")


@dataclass(frozen=True)
class TokenizedTexts:
    """Flattened tokens of a batch of texts. The tokens of text ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    vocabulary: pa.LargeBinaryArray
    ids: np.ndarray
    bounds: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray


def build_normalization_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that lowercases ASCII letters and maps the given ASCII separators to spaces."""
    table = bytearray(
        bytes.maketrans(
            string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
        )
    )
    for separator in separators:
        table[separator] = _SPACE
    return bytes(table)


@runs_in_tasks
def split_words(texts: pa.LargeStringArray, folding: bytes) -> TokenizedTexts:
    """Split texts into dictionary-encoded words, using a ``folding`` table from ``build_normalization_table``."""
    data, offsets = get_text_buffers(texts)
    normalized = np.frombuffer(data.tobytes().translate(folding), np.uint8)
    in_word = np.concatenate([[False], normalized != _SPACE, [False]])
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)
    encoded = slice_by_offsets(
        normalized[in_word[1:-1]], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, offsets),
        starts,
        ends,
    )


def get_text_buffers(
    texts: pa.LargeStringArray | pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and the offsets of each text within it."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_by_offsets(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return a binary array holding the bytes of ``values`` between each pair of consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_list(values: pa.Array) -> list:
    """Convert an Arrow string or binary array to a Python list. Several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into flat ``(range_indices, values)`` arrays with one entry per value."""
    range_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_indices],
    )

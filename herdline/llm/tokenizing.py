"""Tokenize a corpus word by word, caching the results so that repeated words are not re-encoded."""

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from herdline.llm.words import as_list, slice_by_offsets, get_text_buffers
from herdline.runtime.tasks import runs_in_tasks

# A plain word is a run of Latin-1 letters with an optional leading space.
_LETTERS = "".join(
    letter for letter in map(chr, [*range(128), *range(192, 256)]) if letter.isalpha()
)
PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+")

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
# Covers known cases where tokenizers merge across ``pretokenize_on_whitespace`` boundaries or split a plain word.
_PROBE_TEXT = f"One two.\n\nIt's  3,141 (or\t9).Next,and 'more'!\r\n    é 語 \n YouTube iPhone Pokémon {_LETTERS}"


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON definition. Relative names resolve against ``folder`` (default: ``TOKENIZER_DIR``)."""
    return Path(folder or os.environ.get("TOKENIZER_DIR", ""), name).read_text(
        encoding="utf-8"
    )


@runs_in_tasks
def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled, leaving parallelism to Spark by default."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pretokenize_on_whitespace(
    texts: pa.LargeStringArray,
) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Split texts into words, keeping leading whitespace, and return the words with each text's offsets into them.

    Splits occur before a space or newline that is not preceded by whitespace, and between a lowercase ASCII letter
    and a period or comma. Common BPE pre-tokenizer patterns also split at all of these positions.
    """
    data, offsets = get_text_buffers(texts)
    prev_bytes, curr_bytes = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((curr_bytes == ord(" ")) | (curr_bytes == ord("\n"))) & (
        prev_bytes > ord(" ")
    )
    after_multibyte = np.flatnonzero(is_boundary[1:-1] & (prev_bytes >= 0x80)) + 1
    is_boundary[
        after_multibyte[np.isin(data[after_multibyte - 2], _WIDE_SPACE_BYTES)]
    ] = False
    is_boundary[1:-1] |= (
        ((curr_bytes == ord(".")) | (curr_bytes == ord(",")))
        & (prev_bytes >= ord("a"))
        & (prev_bytes <= ord("z"))
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return slice_by_offsets(data, boundaries).view(pa.large_string()), np.searchsorted(
        boundaries, offsets
    )


class WordCache:
    """Caches the bytes computed for each word. The cache is cleared once it exceeds ``max_bytes``.

    Words and values are stored in flat arrays and looked up by binary search over sorted hashes. This uses far less
    memory than a dict, and the memory is fully released afterwards.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], Iterable[bytes]],
        max_bytes: int = 32 * 2**20,
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._clear()

    def translate(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Map each word to its cached bytes and return the concatenated bytes with per-text offsets."""
        if (
            sum(
                arr.nbytes
                for arr in (self._words, self._values, self._hashes, self._slots)
            )
            > self._max_bytes
        ):
            self._clear()
        words, text_offsets = pretokenize_on_whitespace(texts)
        encoded = words.dictionary_encode()
        slots = self._find_or_add(encoded.dictionary.cast(pa.string()))
        data, byte_offsets = get_text_buffers(
            self._values.take(slots).cast(pa.large_binary()).take(encoded.indices)
        )
        return data, byte_offsets[text_offsets]

    def _clear(self) -> None:
        self._words, self._values = pa.array([""]), pa.array([b""])
        self._hashes, self._slots = np.zeros(1, np.int64), np.zeros(1, np.int32)

    def _find_or_add(self, distinct_words: pa.StringArray) -> np.ndarray:
        hashes = np.fromiter(map(hash, as_list(distinct_words)), np.int64)
        positions = np.searchsorted(self._hashes, hashes)
        slots = self._slots.take(positions, mode="clip")
        misses = np.flatnonzero(pc.not_equal(self._words.take(slots), distinct_words))
        misses = misses[np.argsort(hashes[misses])]
        new_words = distinct_words.take(misses)
        new_values = pa.array(list(self._compute(as_list(new_words))), pa.binary())

        slots[misses] = np.arange(len(misses)) + len(self._words)
        self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
        self._slots = np.insert(self._slots, positions[misses], slots[misses])
        self._words = pa.concat_arrays([self._words, new_words])
        self._values = pa.concat_arrays([self._values, new_values])
        return slots


class Encoder:
    """Encodes texts to the same token ids as the underlying tokenizer, without adding special tokens.

    A probe text determines which fast paths are safe. If tokens can cross ``pretokenize_on_whitespace`` boundaries,
    texts are encoded whole. If the tokenizer preprocesses plain words character by character, those words are passed
    directly to its model.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = tokenizer = load_tokenizer(definition)
        probe = " ".join(
            [
                *(
                    token.content
                    for token in tokenizer.get_added_tokens_decoder().values()
                ),
                _PROBE_TEXT,
            ]
        )
        words = as_list(
            pretokenize_on_whitespace(pa.array([probe], pa.large_string()))[0]
        )
        (expected,) = _encode_texts_to_bytes(tokenizer, [probe])
        encode_fns = partial(
            _encode_words_to_bytes, tokenizer, _build_char_mapping(tokenizer)
        ), partial(_encode_texts_to_bytes, tokenizer)
        self._cache = next(
            (
                WordCache(encode_fn)
                for encode_fn in encode_fns
                if b"".join(encode_fn(words)) == expected
            ),
            None,
        )

    def encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts with per-text offsets."""
        if self._cache:
            data, offsets = self._cache.translate(texts)
        else:
            data, offsets = get_text_buffers(
                pa.array(
                    _encode_texts_to_bytes(self._tokenizer, as_list(texts)),
                    pa.large_binary(),
                )
            )
        return data.view("<u4"), offsets // 4


def _encode_texts_to_bytes(
    tokenizer: Tokenizer, texts: Iterable[str]
) -> Iterator[bytes]:
    for batch in batched(texts, 64):
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False):
            ids = encoding.ids
            yield pack(f"<{len(ids)}I", *ids)


def _encode_words_to_bytes(
    tokenizer: Tokenizer, respelling: list[str], words: list[str]
) -> Iterator[bytes]:
    """Like ``_encode_texts_to_bytes``, but plain words skip normalization and pre-tokenization, the slowest steps."""
    plain_mask = [bool(PLAIN_WORD.fullmatch(word)) for word in words]
    tokenize = tokenizer.model.tokenize
    fallback_encodings = _encode_texts_to_bytes(
        tokenizer, (word for word, is_plain in zip(words, plain_mask) if not is_plain)
    )
    for word, is_plain in zip(words, plain_mask):
        if is_plain:
            ids = [token.id for token in tokenize(word.translate(respelling))]
            yield pack(f"<{len(ids)}I", *ids)
        else:
            yield next(fallback_encodings)


def _build_char_mapping(tokenizer: Tokenizer) -> list[str]:
    """Build a lookup table from code point to the character's normalized, pre-tokenized form in a plain word."""

    def preprocess(text: str) -> str:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        pieces = (
            tokenizer.pre_tokenizer.pre_tokenize_str(text)
            if tokenizer.pre_tokenizer
            else [(text, None)]
        )
        return "".join(piece for piece, _ in pieces)

    return [preprocess(chr(code_point) + "a")[:-1] for code_point in range(256)]

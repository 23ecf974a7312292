"""Compute exact token counts for every prefix of a text, so budgeting and truncation need no re-encoding.

Dropping the last token of a BPE encoding gives the encoding of the remaining prefix, and a token sequence is a valid
encoding if and only if every adjacent pair is. So exactly one of the tokens ending at a position is compatible with
the last token of the prefix before it, and the count at that position is that prefix's count plus one. See Berglund
and van der Merwe, "Formalizing BPE tokenization" (2023).
"""

import json
import re
from array import array
from collections.abc import Sequence
from functools import lru_cache, partial
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    get,
    least,
    lit,
    reverse,
    size,
    transform,
    when,
)

from herdline.llm.batches import WorkerSingleton, map_texts
from herdline.llm.tokenizing import PLAIN_WORD, WordCache, load_tokenizer
from herdline.runtime.tasks import runs_in_tasks

# Bytes that map to themselves in a byte-level vocabulary. The rest map, in order, to code points starting at U+0100.
_PRINTABLE = (*range(33, 127), *range(161, 173), *range(174, 256))
# Contractions that the pre-tokenizer regex matches as one piece, although it splits their two-character prefixes.
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")


def compute_prefix_token_counts(
    docs: DataFrame,
    tokenizer: str,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns (default: all) plus a ``prefix_tokens`` array with one count per code point.

    The n-th element is the token count of the first n code points when encoded on their own, without adding special
    tokens. A special token in the text counts as one token. ``tokenizer`` is a JSON definition from
    ``read_tokenizer``; only plain byte-level BPE is supported, and anything else raises ``ValueError``.

    An existing ``prefix_tokens`` column is overwritten. The array is empty for null or empty text and is never
    truncated, so it takes four bytes per character. Rows are processed independently, with no deduplication or shuffle.
    """
    _validate_tokenizer_spec(json.loads(tokenizer))
    word_cache = WorkerSingleton(docs.sparkSession, _build_count_delta_cache, tokenizer)
    return map_texts(
        docs,
        text,
        partial(_count_prefix_tokens, word_cache),
        "prefix_tokens array<int>",
        keep,
    )


def token_count(counts: Column, chars: Column | None = None) -> Column:
    """Look up the token count of the first ``chars`` code points (default: all) in a ``prefix_tokens`` array."""
    length = size(counts) if chars is None else least(size(counts), chars).cast("int")
    return coalesce(get(counts, length - 1), lit(0)).cast("long")


def max_prefix_length(counts: Column, budget: Column | int) -> Column:
    """Return the length of the longest prefix with at most ``budget`` tokens, given a ``prefix_tokens`` array.

    Counts are not monotonic, so this finds the last position within the budget instead of stopping at the first
    position that exceeds it.
    """
    position_from_end = array_position(
        reverse(transform(counts, lambda count: count <= budget)), True
    )
    max_length = (size(counts) + 1 - position_from_end) % (size(counts) + 1)
    return when(token_count(counts) <= budget, size(counts)).otherwise(max_length)


def truncate_to_token_budget(
    text: Column, counts: Column, budget: Column | int
) -> Column:
    """Truncate text to its longest prefix with at most ``budget`` tokens. Nulls are preserved."""
    return F.left(text, max_prefix_length(counts, budget).cast("int"))


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            [
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ],
        ),
        *(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
        *(re.search(r"[\s.,]", token["content"]) for token in spec["added_tokens"]),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "prefix counts need a byte-level BPE tokenizer without a normalizer or further options"
        )


@runs_in_tasks
def _count_prefix_tokens(words: WorkerSingleton, texts: pa.Array) -> list[pa.Array]:
    data, offsets = words.get().translate(texts)
    deltas = data.view(np.int16)
    offsets = offsets // 2
    totals = np.cumsum(np.insert(deltas, 0, 0), dtype=np.int32)
    return [
        pa.ListArray.from_arrays(
            offsets, totals[1:] - np.repeat(totals[offsets[:-1]], np.diff(offsets))
        )
    ]


def _build_count_delta_cache(definition: str) -> WordCache:
    """Build a cache that maps each word to its per-character token count deltas."""
    counter = PrefixTokenCounter(definition)

    def encode_deltas(word: str) -> bytes:
        counts = counter.counts(word)
        return array("h", list(map(sub, counts[1:], counts))).tobytes()

    return WordCache(partial(map, encode_deltas))


class PrefixTokenCounter:
    """Counts the tokens in each prefix of a word using dynamic programming.

    Internal token ids are assigned to single bytes first, then to merged tokens in merge order.
    """

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        non_printable = (byte for byte in range(256) if byte not in _PRINTABLE)
        byte_decoder = dict(enumerate(non_printable, start=256))
        vocab = {chr(byte): byte for byte in range(256)}
        halves = [(byte, byte) for byte in range(256)]
        for merge in spec["model"]["merges"]:
            left, right = (
                symbol.translate(byte_decoder)
                for symbol in (merge.split(" ") if isinstance(merge, str) else merge)
            )
            if left + right in vocab or left not in vocab or right not in vocab:
                raise ValueError(
                    "prefix counts need each token to come from one merge of earlier tokens"
                )
            vocab[left + right] = len(halves)
            halves.append((vocab[left], vocab[right]))

        is_valid_pair = partial(
            _stay_apart,
            halves,
            {pair: token for token, pair in enumerate(halves) if token >= 256},
        )
        self._stay_apart = lru_cache(maxsize=2**18)(is_valid_pair)
        self._tokens = ahocorasick.Automaton()
        reachable = set(range(256))
        for token_str, token in vocab.items():
            # A token is unreachable if an earlier merge combines the bytes of its two halves differently.
            if (
                token < 256
                or reachable.issuperset(halves[token])
                and is_valid_pair(*halves[token], until=token)
            ):
                reachable.add(token)
                self._tokens.add_word(token_str, (token, len(token_str)))
        self._tokens.make_automaton()

        self._split = load_tokenizer(definition).pre_tokenizer.pre_tokenize_str
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        if any(
            inner != outer and inner in outer
            for inner in special_tokens
            for outer in special_tokens
        ):
            raise ValueError(
                "prefix counts need special strings that do not contain each other"
            )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")

    def counts(self, word: str) -> list[int]:
        """Return the token count of ``word[:n]`` for every n from 0 to ``len(word)``."""
        if PLAIN_WORD.fullmatch(word) and not self._special.search(word):
            return self._piece_counts(word)
        counts = [0]
        for special_match in self._special.finditer(word):
            # An incomplete special token is tokenized as ordinary text.
            self._extend(counts, word[len(counts) - 1 : special_match.end() - 1])
            counts.append(counts[special_match.start()] + 1)
        self._extend(counts, word[len(counts) - 1 :])
        return counts

    def _extend(self, counts: list[int], text: str) -> None:
        """Append the prefix counts for text without special tokens.

        A prefix pre-tokenizes differently from the full text in two cases: long contractions and whitespace runs.
        """
        prev_piece, prev_start_count, start_count = "", 0, counts[-1]
        for _, (start, end) in self._split(text):
            piece = text[start:end]
            new_counts = [start_count + count for count in self._piece_counts(piece)]
            end_count = new_counts[-1]
            if piece in _LONG_CONTRACTIONS:
                new_counts[2] = start_count + 2
            elif (
                prev_piece.isspace()
                and piece[0].isspace()
                and len(self._split(prev_piece + piece[0])) == 1
            ):
                new_counts[1] = (
                    prev_start_count + self._piece_counts(prev_piece + piece[0])[-1]
                )
            counts += new_counts[1:]
            prev_piece, prev_start_count, start_count = piece, start_count, end_count

    def _piece_counts(self, piece: str) -> list[int]:
        byte_str = piece if piece.isascii() else piece.encode().decode("latin-1")
        counts = [0]
        last_tokens = [None]
        cursor = 0
        is_valid_pair = self._stay_apart
        for end, (token, length) in self._tokens.iter(byte_str):
            if end == cursor:
                start = end + 1 - length
                if not start or is_valid_pair(last_tokens[start], token):
                    last_tokens.append(token)
                    counts.append(counts[start] + 1)
                    cursor += 1
        if byte_str is piece:
            return counts
        return [
            count
            for count, next_byte in zip(counts, byte_str + " ")
            if not "\x80" <= next_byte < "\xc0"
        ]


def _stay_apart(
    halves: list[tuple],
    merges: dict[tuple, int],
    left: int,
    right: int,
    until: int = 2**31,
) -> bool:
    """Check whether two tokens' concatenated bytes encode to the same pair, using only merges ranked below ``until``.

    Merges are undone in reverse order to detect whether a merge across the token boundary would have applied first.
    """
    while merges.get((left, right), until) >= until:
        if left < 256 and right < 256:
            return True
        if left > right:
            until, left = left, halves[left][1]
        else:
            until, right = right + 1, halves[right][0]
    return False

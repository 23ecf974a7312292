"""Character n-gram models with interpolated Kneser-Ney smoothing, stored as sorted arrays of hashes.

See Chen and Goodman, "An empirical study of smoothing techniques for language modeling" (1998).
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from herdline.llm.words import as_list, lengths_to_offsets
from herdline.runtime.tasks import runs_in_tasks

# Unigrams back off to a uniform distribution over 2**ALPHABET_BITS characters, the same for every language.
ALPHABET_BITS = 16

_SPACE, _BEFORE_TEXT = ord(" "), ord("^")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class CharNgrams:
    """The n-gram ending at each character of a batch of texts, encoded as a row index into ``distinct``.

    The n-grams of text ``i`` are ``ids[bounds[i]:bounds[i + 1]]``. Texts without letters are excluded; ``rows``
    holds the input indices of the remaining texts.
    """

    distinct: np.ndarray
    ids: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray


@runs_in_tasks
def character_grams(texts: pa.Array, order: int) -> CharNgrams:
    """Extract n-grams after normalizing texts to lowercase words of letters and marks, each followed by one space."""
    strings = as_list(texts)
    sizes = np.array([len(text) + 1 for text in strings])
    starts = lengths_to_offsets(sizes)[:-1]
    codes = np.frombuffer(" ".join([*strings, ""]).encode("utf-32-le"), "<u4")

    char_map = np.zeros(codes.max() + 1, np.uint32)
    is_letter = np.zeros(codes.max() + 1, bool)
    char_map[codes] = _SPACE
    for code in np.flatnonzero(char_map):
        category = unicodedata.category(chr(code))[0]
        if category in "LM":
            char_map[code], is_letter[code] = ord(chr(code).lower()[0]), category == "L"
    has_letter = np.logical_or.reduceat(is_letter[codes], starts)

    codes = char_map[codes]
    in_word = codes != _SPACE
    keep_mask = (in_word | np.roll(in_word, 1)) & np.repeat(has_letter, sizes)
    bounds = lengths_to_offsets(
        np.add.reduceat(keep_mask, starts, dtype=np.int32)[has_letter]
    )
    columns = [codes[keep_mask]]
    for _ in range(order - 1):
        columns.insert(0, np.roll(columns[0], 1))
        columns[0][bounds[:-1]] = _BEFORE_TEXT

    encoded = pa.array(_hashes(columns, bounds[-1])).dictionary_encode()
    ids = encoded.indices.to_numpy()
    positions = np.empty(len(encoded.dictionary), np.int32)
    positions[ids] = np.arange(len(ids), dtype=np.int32)
    return CharNgrams(
        np.column_stack([column[positions] for column in columns]),
        ids,
        bounds,
        np.flatnonzero(has_letter),
    )


def fit_kneser_ney(
    ngrams: np.ndarray, counts: np.ndarray
) -> list[tuple[np.ndarray, ...]]:
    """Fit one language's model from the counts of its distinct highest-order n-grams.

    Returns one level per order, starting with unigrams. Each holds the sorted n-gram hashes, their discounted
    probabilities, the sorted context hashes, and each context's backoff weight. Lower orders use continuation
    counts: the number of distinct characters that precede the n-gram.
    """
    levels = []
    while ngrams.shape[1]:
        n1 = np.count_nonzero(counts == 1)
        n2 = np.count_nonzero(counts == 2)
        discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
        contexts, context_ids = np.unique(
            _hashes(ngrams.T[:-1], len(ngrams)), return_inverse=True
        )
        totals = np.bincount(context_ids, counts)
        keys = _hashes(ngrams.T, len(ngrams))
        sort_order = np.argsort(keys)
        probs = (counts - discount) / totals[context_ids]
        levels.insert(
            0,
            (
                keys[sort_order],
                probs[sort_order],
                contexts,
                discount * np.bincount(context_ids) / totals,
            ),
        )
        _, first_indices, counts = np.unique(
            _hashes(ngrams.T[1:], len(ngrams)), return_index=True, return_counts=True
        )
        ngrams = ngrams[first_indices, 1:]
    return levels


def ngram_probabilities(
    levels: list[tuple[np.ndarray, ...]], ngrams: np.ndarray
) -> np.ndarray:
    """Return the conditional probability of each n-gram's last character given the preceding ones."""
    result = np.full(len(ngrams), 2.0**-ALPHABET_BITS)
    for length, (keys, probs, contexts, backoff_weights) in enumerate(levels, start=1):
        columns = ngrams.T[-length:]
        result *= _lookup_sorted(
            contexts, backoff_weights, _hashes(columns[:-1], len(ngrams)), missing=1
        )
        result += _lookup_sorted(keys, probs, _hashes(columns, len(ngrams)), missing=0)
    return result


def cross_entropies(
    models: list[list], texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's normalized length and bits per character under each model. Both are 0 if it has no letters."""
    ngrams = character_grams(texts, order)
    lengths = np.zeros(len(texts), np.int64)
    bits = np.zeros((len(texts), len(models)))
    lengths[ngrams.rows] = np.diff(ngrams.bounds)
    ids = ngrams.ids.astype(np.intp)
    for model_index, levels in enumerate(models):
        surprisal = -np.log2(ngram_probabilities(levels, ngrams.distinct))
        bits[ngrams.rows, model_index] = (
            np.add.reduceat(surprisal[ids], ngrams.bounds[:-1]) / lengths[ngrams.rows]
        )
    return lengths, bits


def _hashes(columns: np.ndarray | list[np.ndarray], count: int) -> np.ndarray:
    hashes = np.ones(count, np.uint64)
    for column in columns:
        hashes *= _HASH_MULTIPLIER
        hashes += column
    return hashes


def _lookup_sorted(
    sorted_keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, missing: float
) -> np.ndarray:
    indices = np.minimum(np.searchsorted(sorted_keys, query_keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == query_keys, values[indices], missing)

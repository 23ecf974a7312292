"""Convert texts to sets of hashed word shingles."""

from collections.abc import Sequence
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from herdline.llm.batches import map_texts
from herdline.llm.words import (
    as_list,
    lengths_to_offsets,
    split_words,
    build_normalization_table,
)
from herdline.runtime.tasks import runs_in_tasks

_NORMALIZATION_TABLE = build_normalization_table(b" \t\n\v\f\r")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Partitions per token by which a similar set may differ. The headroom covers empty partitions and chance matches.
_PARTS_PER_DIFFERENCE = 1.125


def compute_shingle_sets(
    docs: DataFrame,
    width: int,
    keep: Sequence[str],
    share: float = 1.0,
    text: str = "text",
    parts_for: Fraction | None = None,
) -> DataFrame:
    """Return the ``keep`` columns plus the ``size``, ``fingerprint`` and ``tokens`` of each text's shingle set.

    Text is split on ASCII whitespace, and A-Z is lowercased. A shingle is ``width`` consecutive words, or all the
    words of a shorter text. Null or blank text has no shingles. A token is a shingle's 64-bit hash, and the
    fingerprint is a 128-bit hash of the whole set. ``tokens`` keeps those in the lowest ``share`` of the hash space.

    Passing a Jaccard threshold as ``parts_for`` adds ``parts``, the set's partition signatures. Any set whose
    similarity to this one meets the threshold shares all but at most ``max_private`` of those signatures.
    """
    schema = "size bigint, fingerprint binary, tokens array<bigint>"
    if parts_for:
        schema += ", parts array<bigint>, max_private bigint"
    return map_texts(
        docs, text, partial(_shingle_batch, width, share, parts_for), schema, keep
    )


@runs_in_tasks
def _shingle_batch(
    width: int, share: float, parts_for: Fraction | None, texts: pa.Array
) -> list:
    words = split_words(texts, _NORMALIZATION_TABLE)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_list(words.vocabulary)), np.uint64
    )[words.ids]
    shingle_sets = [
        _distinct_shingles(word_hashes[start:stop], width)
        for start, stop in pairwise(words.bounds.tolist())
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    tokens = np.concatenate(shingle_sets)
    sample_indices = np.flatnonzero(tokens >> 32 < round(share * 2**32))
    token_lists = pa.ListArray.from_arrays(
        np.searchsorted(sample_indices, lengths_to_offsets(sizes)),
        tokens[sample_indices].view(np.int64),
    )
    columns = [
        sizes,
        [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets],
        token_lists,
    ]
    if parts_for:
        columns.extend(
            zip(
                *(
                    _compute_partition_signatures(shingles, parts_for)
                    for shingles in shingle_sets
                )
            )
        )
    return columns


def _compute_partition_signatures(
    tokens: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, int]:
    """Return a set's partition signatures and how many a set with Jaccard similarity >= ``threshold`` can lack.

    Tokens are partitioned into equal-width hash ranges. Two similar sets differ in at most ``1 / threshold - 1``
    times the smaller set's size, and each differing token changes one partition. Both sets must be partitioned the
    same way, so the partition count is derived from the next power of two above that size, and each set is
    partitioned once for every possible power.
    """
    size = len(tokens)
    overlap_weight = threshold.numerator
    diff_weight = threshold.denominator - threshold.numerator
    min_candidate_size = -(-size * threshold.numerator // threshold.denominator)
    high_bits = (tokens >> 32).view(np.int64)
    signature_groups, min_shared = [], size
    for exponent in range(min_candidate_size.bit_length(), size.bit_length() + 1):
        partition_sums = np.zeros(
            int(2**exponent * diff_weight / overlap_weight * _PARTS_PER_DIFFERENCE) + 1,
            np.uint64,
        )
        np.add.at(partition_sums, (high_bits * len(partition_sums)) >> 32, tokens)
        signature_groups.append(partition_sums[partition_sums != 0] + exponent)
        min_shared = min(
            min_shared,
            len(signature_groups[-1])
            - min(size, 2**exponent) * diff_weight // overlap_weight,
        )
    signatures = np.concatenate(signature_groups).view(np.int64)
    return signatures, len(signatures) - min_shared


def _distinct_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    if not len(word_hashes):
        return word_hashes
    n_shingles = max(len(word_hashes) - width + 1, 1)
    shingles = word_hashes[:n_shingles].copy()
    for offset in range(1, min(width, len(word_hashes))):
        shingles *= _HASH_MULTIPLIER
        shingles += word_hashes[offset : offset + n_shingles]
    shingles.sort()
    return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]

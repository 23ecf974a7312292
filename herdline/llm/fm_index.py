"""A word-level FM-index for a single shard, with vectorized search over batches of phrases.

See Ferragina and Manzini, "Indexing compressed text" (2005), and for the level-wise layout of the wavelet tree
Claude, Navarro and Ordóñez, "The wavelet matrix" (2015).
"""

import numpy as np

from herdline.runtime.tasks import runs_in_tasks

END_OF_TEXT = 0


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 * (len(bits) // 64 + 1) - len(packed))).view(
            "<u8"
        )
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & mask
        )


class WaveletTree:
    """A symbol sequence stored as one bit vector per level, least significant bit first.

    Each level stably partitions zeros before ones, so the leaves are sorted by symbol. A traversal from the
    root therefore ends at the symbol's rank plus the count of all smaller symbols, which is exactly the
    LF-mapping that backward search needs.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & (1 << level)) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus equal ones before each position. Defaults to the symbol at that position."""
        for level, bits in enumerate(self._levels):
            ones = bits.rank(positions)
            goes_right = bits[positions] if symbols is None else symbols & (1 << level)
            positions = np.where(goes_right, bits.zeros + ones, positions - ones)
        return positions


class FMIndex:
    """A phrase index over texts of positive symbols, each terminated by ``END_OF_TEXT``. The texts are not stored.

    A row is an index into the suffix array. A suffix's position is sampled only if it starts a text or is
    a multiple of ``sample_rate``; other positions are recovered by LF-mapping back to a sampled one.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16) -> None:
        suffixes = suffix_array(symbols)
        bwt = symbols[suffixes - 1]
        is_sampled = (suffixes % sample_rate == 0) | (bwt == END_OF_TEXT)
        self._size = len(symbols)
        self._tree = WaveletTree(bwt)
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's first row and match count. Phrases are slices of ``symbols`` and must be in-vocabulary."""
        rows = np.repeat([[0], [self._size]], len(starts), axis=1)
        active = np.arange(len(starts))
        for n_matched in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > n_matched) & (rows[0, active] < rows[1, active])
            ]
            prev_symbols = symbols[starts[active] + lengths[active] - n_matched - 1]
            rows[:, active] = self._tree.sorted_rank(rows[:, active], prev_symbols)
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._tree.sorted_rank(rows[~is_sampled])
            steps = steps + 1
        return positions


@runs_in_tasks
def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

    Each text terminator is treated as a unique symbol, so comparisons never cross a text boundary.
    """
    size = len(symbols)
    terminators = np.flatnonzero(symbols == END_OF_TEXT)
    codes = symbols.astype(np.int64) + len(terminators)
    codes[terminators] = np.arange(1, len(terminators) + 1)
    bits_per_code = int(codes.max()).bit_length()
    prefix_len = 63 // bits_per_code
    codes = np.pad(codes, (0, prefix_len))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys <<= bits_per_code
        keys |= codes[offset : offset + size]

    order = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    tied_rows = suffixes = np.arange(size)
    while len(tied_rows):
        sort_idx = np.argsort(keys)
        suffixes = suffixes[sort_idx]
        keys = keys[sort_idx]
        order[tied_rows] = suffixes
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[suffixes] = np.maximum.accumulate(tied_rows * is_boundary[:-1])
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        tied_rows = tied_rows[tied]
        suffixes = suffixes[tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_len]
        prefix_len *= 2
    return order

"""An FM-index over an integer sequence (Ferragina and Manzini, 2000), with vectorised multi-pattern search."""

from __future__ import annotations

import numpy as np

from quadrille.llm.arrays import lengths_to_offsets, run_start_mask


def suffix_array(sequence: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence whose last symbol is unique.

    Uses prefix doubling: each pass doubles the compared prefix length and sorts only the suffixes that are still tied.
    """
    order = np.arange(len(sequence))
    tied = np.arange(len(sequence))
    rank, prefix_length = sequence.astype(np.int32), 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes].astype(np.int64) << 32 | rank.take(
            suffixes + prefix_length, mode="clip"
        )
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        is_run_start = run_start_mask(keys[key_order])
        order[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied.compress(~(is_run_start & np.roll(is_run_start, -1)))
        prefix_length *= 2
    return order


class BitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1 != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        return self._before[word_idx] + np.bitwise_count(
            self._words[word_idx] & low_mask
        )


class WaveletTree:
    """A wavelet tree that stores all nodes of a level in one bit vector, also known as a wavelet matrix.

    It splits on the least significant bit first, so its leaves are in symbol order. A traversal therefore ends at the
    symbol's rank plus the number of smaller symbols, which is the LF mapping that an FM-index needs.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols before each position.

        ``symbols`` defaults to the symbol stored at each position.
        """
        for bit, level in enumerate(self._levels):
            ones_before = level.rank(positions)
            is_set = level[positions] if symbols is None else symbols & (1 << bit) != 0
            positions = np.where(
                is_set, level.zeros + ones_before, positions - ones_before
            )
        return positions


class FmIndex:
    """An FM-index over positive symbols.

    Stores the Burrows-Wheeler transform in a wavelet tree and samples one in every ``sampling`` suffix positions.
    """

    def __init__(self, symbols: np.ndarray, sampling: int = 16):
        sequence = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(sequence)
        is_sampled = suffixes % sampling == 0
        self._preceding = WaveletTree(sequence[suffixes - 1])
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run backward search for the patterns ``symbols[start:start + length]``, where 0 marks an unindexed symbol.

        Returns the first matching suffix array row and the number of matches for each pattern.
        """
        rows = np.zeros((2, len(starts)), np.int64)
        rows[1] = self._is_sampled.zeros + len(self._samples)
        active, n_matched = np.arange(len(starts)), 0
        while len(active):
            n_matched += 1
            symbol = symbols[starts[active] + lengths[active] - n_matched]
            rows[:, active] = low, high = self._preceding.sorted_rank(
                rows[:, active], symbol
            ) * (symbol > 0)
            active = active[(low < high) & (lengths[active] > n_matched)]
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the sequence position of each suffix array row by following the LF mapping to a sampled suffix."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._is_sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.sorted_rank(rows[~is_sampled])
            steps = steps + 1
        return positions

"""A word-level FM-index over one shard, with vectorized phrase search.

See Ferragina and Manzini, "Opportunistic data structures with applications", 2000, and for the
level-wise wavelet tree Claude, Navarro and Ordóñez, "The wavelet matrix", 2015.
"""

import numpy as np

# Phrase sentinels: PADDING left-pads short phrases; ABSENT marks a symbol missing from the text.
PADDING = -1
ABSENT = -2

_SAMPLE_RATE = 16


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._before = np.cumsum(popcounts, dtype=np.int64) - popcounts

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        prefix_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(
            1
        )
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & prefix_mask
        )


class WaveletTree:
    """A wavelet tree for symbol rank queries, with one bit vector per symbol bit.

    Levels run from the least to the most significant bit, so the symbols are sorted after the last
    level. A traversal therefore ends at a symbol's rank plus the count of all smaller symbols.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            zero_indices = np.flatnonzero(~bits)
            one_indices = np.flatnonzero(bits)
            self._levels.append((RankBitVector(bits), len(zero_indices)))
            symbols = symbols.take(np.concatenate([zero_indices, one_indices]))

    def sorted_place(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map `symbols` at `positions` to sorted order (LF mapping). Defaults to stored symbols."""
        for level, (bits, num_zeros) in enumerate(self._levels):
            is_one = (
                bits.at(positions) if symbols is None else symbols & (1 << level) != 0
            )
            ones_before = bits.rank(positions)
            positions = np.where(
                is_one, num_zeros + ones_before, positions - ones_before
            )
        return positions


class FmIndex:
    """An FM-index over positive symbols.

    Stores the Burrows-Wheeler transform and a suffix array sampled at every 16th text position.
    """

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        is_sampled = suffixes % _SAMPLE_RATE == 0
        self._size = len(text)
        self._transform = WaveletTree(text[suffixes - 1])
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching suffix array row and the match count for each phrase."""
        bounds = np.zeros((2, len(phrases)), np.int64)
        candidates = np.flatnonzero((phrases != ABSENT).all(axis=1))
        bounds[1, candidates] = self._size
        for symbols in phrases.T[::-1]:
            candidates = candidates[symbols[candidates] != PADDING]
            new_bounds = self._transform.sorted_place(
                bounds[:, candidates], symbols[candidates]
            )
            bounds[:, candidates] = new_bounds
            candidates = candidates[new_bounds[0] < new_bounds[1]]
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by stepping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(_SAMPLE_RATE):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.sorted_place(rows[~is_sampled])
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of `text` by prefix doubling. The last symbol must be unique.

    Each pass doubles the compared prefix length and re-sorts only the suffixes that are still tied.
    """
    rank = text.astype(np.int64)
    order = np.arange(len(text))
    tied = np.arange(len(text))
    prefix_length = 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] << 32 | rank.take(suffixes + prefix_length, mode="clip")
        sort_indices = np.argsort(keys)
        suffixes = suffixes[sort_indices]
        keys = keys[sort_indices]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        order[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
        prefix_length *= 2
    return order

"""Word shingles and their parity sketches.

Each shingle in a set is XORed into one bucket of a sketch. Shared shingles cancel out, so the
number of differing buckets is at most the size of the sets' symmetric difference. Two bucket sizes
are used:

- 64-bit buckets (blocks) hold the XOR of full hashes and serve as join keys. They are wide enough
  to make collisions between unrelated sets negligible, even among billions of sets.
- 1-bit buckets allow a fast Hamming distance check that prunes most candidates.

Only sketches of equal width are comparable, so sets are grouped into bands by the bit length of
their size. A pair is compared in the band of its smaller set.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from platelake.llm.batches import split_words

# The low bits of a key encode its band.
BAND_MASK = 63

_WHITE_SPACE = b" \t\n\x0b\x0c\r"
_MIN_BLOCKS = 64
_BITS_PER_SHINGLE = 8
# 2**64 divided by the golden ratio, rounded to the nearest odd integer.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle width (`words`) and minimum Jaccard similarity (`percent`) for two texts to match."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"{self} needs at least one word and from 1 to 100 percent"
            )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A non-blank text with fewer than `width` words forms a single shingle.
    """
    words = split_words(texts, _WHITE_SPACE)
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.ids
    ]
    # ngram_hashes[k][i] is the hash of the k + 1 words starting at position i.
    ngram_hashes = [word_hashes]
    for k in range(1, width):
        ngram_hashes.append(
            _mix_hashes(ngram_hashes[-1][:-1] * _GOLDEN_RATIO_64 + word_hashes[k:])
        )

    sets = []
    for start, end in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        k = max(min(width, end - start) - 1, 0)
        hashes = np.sort(ngram_hashes[k][start : end - k])
        sets.append(np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]]))
    return sets


def block_keys(shingles: np.ndarray, percent: int, block_factor: float) -> np.ndarray:
    """Return join keys for a set's non-empty blocks, in every band where it can have a match.

    A band has `block_factor` times as many blocks as can differ between two similar sets. Empty
    blocks produce no key. If a set has so few non-empty blocks that all could differ, the band
    number is added as a fallback key. Any match that shares no non-empty block has that key too.
    """
    size = len(shingles)
    min_match_size = -(-size * percent // 100)
    keys = [shingles[:0]]
    for band in range(max(min_match_size.bit_length(), 1), size.bit_length() + 1):
        n_blocks = max(
            _MIN_BLOCKS, int(block_factor * 2**band * (100 - percent) / percent) + 1
        )
        blocks = np.zeros(n_blocks, np.uint64)
        np.bitwise_xor.at(blocks, (shingles % n_blocks).view(np.int64), shingles)
        occupied = blocks[blocks != 0]
        if len(occupied) <= min(size, 2**band) * (100 - percent) // percent:
            occupied = np.append(occupied, np.uint64(0))
        keys.append(occupied & ~np.uint64(BAND_MASK) | np.uint64(band))
    return np.concatenate(keys).view(np.int64)


def find_spanning_edges(
    sets: list[np.ndarray], labels: np.ndarray, percent: int
) -> list[tuple]:
    """Return pairs of labels that form a spanning forest of the similarity graph.

    Sets with the same label are already connected and are not compared. Each new edge merges two
    labels.
    """
    labels = labels.copy()
    edges = []
    for i, j in _candidate_pairs(sets, labels, percent):
        if labels[j] != labels[i] and _thresholded_jaccard(sets[i], sets[j], percent):
            edges.append((labels[i], labels[j]))
            labels[labels == labels[j]] = labels[i]
    return edges


def find_scored_edges(
    sets: list[np.ndarray], labels: np.ndarray, percent: int
) -> np.ndarray:
    """Return all similar pairs with different labels: indices `one` < `other`, and `similarity`."""
    edges = [
        (i, j, similarity)
        for i, j in _candidate_pairs(sets, labels, percent)
        if (similarity := _thresholded_jaccard(sets[i], sets[j], percent))
    ]
    return np.array(
        edges, [("one", np.int64), ("other", np.int64), ("similarity", np.float64)]
    )


def bit_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Return one uint64-packed bitmap per set. A bit is 1 if an odd number of shingles hash to it."""
    n_bits = 64 * (max(map(len, sets)) * _BITS_PER_SHINGLE // 64 + 1)
    counts = (
        np.bincount((shingles % n_bits).view(np.int64), minlength=n_bits)
        for shingles in sets
    )
    return np.stack([np.packbits(count & 1 == 1) for count in counts]).view(np.uint64)


def _candidate_pairs(
    sets: list[np.ndarray], labels: np.ndarray, percent: int
) -> Iterator[tuple[int, int]]:
    """Yield index pairs of sets with different labels that pass the Hamming distance filter.

    `labels` is re-read for each set, so merging labels during iteration saves comparisons.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    sketches = bit_sketches(sets)
    for i in range(len(sets) - 1):
        candidates = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
        distances = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
            axis=1, dtype=np.int64
        )
        may_match = (100 + percent) * distances <= (100 - percent) * (
            sizes[i] + sizes[candidates]
        )
        for j in candidates[may_match].tolist():
            yield i, j


def _thresholded_jaccard(
    left: np.ndarray, right: np.ndarray, percent: int
) -> float | None:
    """Return the Jaccard similarity of two sets, or None if it is below the `percent` threshold."""
    intersection_size = len(np.intersect1d(left, right, assume_unique=True))
    union_size = len(left) + len(right) - intersection_size
    return (
        intersection_size / union_size
        if 100 * intersection_size >= percent * union_size
        else None
    )


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ hashes >> np.uint64(32)) * _GOLDEN_RATIO_64
    return mixed ^ mixed >> np.uint64(29)

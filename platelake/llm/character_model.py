"""Extract character n-grams and score them with a language model stored in sorted hash arrays."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from platelake.llm.batches import lengths_to_offsets

ORDER = 4

# Fraction of the unigram backoff mass assigned to a character never seen in a language.
_UNSEEN_CHARACTER_PROB = 2.0**-12
# One odd multiplier per position. An n-gram's hash is the weighted sum of its code points.
_HASH_MULTIPLIERS = np.random.PCG64(0).random_raw(ORDER) | np.uint64(1)
_SPACE = ord(" ")

# Parallel arrays of sorted hashes and their values.
HashArray = tuple[np.ndarray, np.ndarray]
# The discounted probability of each n-gram and the backoff weight of each context.
CharacterModel = tuple[HashArray, HashArray]


class Ngrams(NamedTuple):
    """The flattened n-grams of a batch of texts, as `ids` into the code point rows of `distinct`.

    The n-grams of text i are `ids[offsets[i]:offsets[i + 1]]`.
    """

    ids: np.ndarray
    distinct: np.ndarray
    offsets: np.ndarray


def extract_character_ngrams(texts: pa.Array) -> Ngrams:
    """Extract one n-gram per letter and word end, ignoring case and treating non-letters as spaces."""
    padded = [f"{' ' * (ORDER - 1)}{text.lower()} " for text in texts.to_pylist()]
    text_offsets = lengths_to_offsets([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")

    is_letter = _is_letter(code_points)
    is_ngram_end = is_letter.copy()
    is_ngram_end[1:] |= is_letter[:-1]
    keep_mask = is_ngram_end.copy()
    keep_mask[text_offsets[:-1, None] + np.arange(ORDER - 1)] = True
    symbols = np.where(is_letter, code_points, _SPACE)[keep_mask]
    end_indices = np.flatnonzero(is_ngram_end[keep_mask])

    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(symbols, (ORDER - 1, 0)), ORDER
    )
    ids, hashes = pd.factorize(_hash_ngrams(windows)[end_indices])
    distinct_indices = np.empty(len(hashes), np.int64)
    distinct_indices[ids] = end_indices
    counts = np.add.reduceat(is_ngram_end, text_offsets[:-1], dtype=np.int64)
    return Ngrams(ids, windows[distinct_indices], lengths_to_offsets(counts))


def decode_ngrams(ngrams: np.ndarray) -> pa.Array:
    """Decode rows of code points into strings."""
    return pa.array(
        np.ascontiguousarray(ngrams, "<u4").view(f"<U{ORDER}").ravel(), pa.string()
    )


def build_model(ngrams: np.ndarray, discounted_probs: np.ndarray) -> CharacterModel:
    """Build a model from n-gram strings of all orders and their discounted probabilities.

    Each context's remaining probability mass is its backoff weight to the next lower order, so
    the model stays normalized regardless of pruning.
    """
    padded = "".join(ngram.rjust(ORDER, "\0") for ngram in ngrams)
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4").reshape(-1, ORDER)
    hashes = _hash_ngrams(code_points)
    sort_order = np.argsort(hashes)
    contexts, context_ids = np.unique(
        _hash_ngrams(code_points[:, :-1]), return_inverse=True
    )
    backoff_weights = 1 - np.bincount(context_ids, discounted_probs)
    return (hashes[sort_order], discounted_probs[sort_order]), (
        contexts,
        np.maximum(backoff_weights, 1e-15),
    )


def probabilities(model: CharacterModel, ngrams: np.ndarray) -> np.ndarray:
    """Return the interpolated probability of each n-gram's last character given its context."""
    prob_table, backoff_table = model
    probs = np.full(len(ngrams), _UNSEEN_CHARACTER_PROB)
    for start in reversed(range(ORDER)):
        discounted_probs = _look_up(prob_table, _hash_ngrams(ngrams[:, start:]), 0.0)
        probs = (
            discounted_probs
            + _look_up(backoff_table, _hash_ngrams(ngrams[:, start:-1]), 1.0) * probs
        )
    return probs


def code_lengths(model: CharacterModel, ngrams: Ngrams) -> np.ndarray:
    """Return the negative log-likelihood of each text, in bits."""
    bits = -np.log2(probabilities(model, ngrams.distinct))
    totals = np.zeros(len(ngrams.offsets) - 1)
    has_ngrams = np.diff(ngrams.offsets) > 0
    totals[has_ngrams] = np.add.reduceat(
        bits[ngrams.ids], ngrams.offsets[:-1][has_ngrams]
    )
    return totals


def _is_letter(code_points: np.ndarray) -> np.ndarray:
    """Return a mask of Unicode letters and combining marks, which many scripts use for vowels."""
    lookup_table = np.bincount(code_points) > 0
    unique_points = np.flatnonzero(lookup_table)
    lookup_table[unique_points] = [
        unicodedata.category(chr(point))[0] in "LM" for point in unique_points
    ]
    return lookup_table[code_points]


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for code_points, multiplier in zip(ngrams.T[::-1], _HASH_MULTIPLIERS):
        hashes += code_points * multiplier
    return hashes


def _look_up(table: HashArray, hashes: np.ndarray, default: float) -> np.ndarray:
    keys, values = table
    indices = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    return np.where(keys[indices] == hashes, values[indices], default)

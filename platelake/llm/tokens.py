"""Encode text as token ids using a tokenizer file from the `tokenizers` library."""

import os
import string
from array import array
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from platelake.llm.batches import get_bytes_and_offsets, to_binary_array

# Ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_CACHE_BYTES = 64 * 2**20
_TEXTS_PER_CALL = 4096


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and its end-of-document token id.

    Set `by_word` only if the tokenizer drops whitespace and never merges a letter with the
    punctuation after it. Each distinct word is then encoded once, which is several times faster.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(
        cls,
        filename: str,
        end_id: int,
        by_word: bool = False,
        folder: str | None = None,
    ) -> "Vocabulary":
        """Load a tokenizer file from `folder` (default: TOKENIZER_DIR). Executors don't need it."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], filename)
        return cls(path.read_text(encoding="utf-8"), end_id, by_word)


def word_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the lowercase word BPE used for packing by default. The end-of-document id is 2."""
    return Vocabulary.from_file(
        "word_bpe_49k.json", end_id=2, by_word=True, folder=folder
    )


class Encoder:
    """Per-worker text encoder with a size-limited cache of encoded words."""

    def __init__(self, vocabulary: Vocabulary):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end = np.array([vocabulary.end_id], ID_TYPE).tobytes()
        self._by_word = vocabulary.by_word
        self._known = pa.schema(
            {"word": pa.large_binary(), "ids": pa.large_binary()}
        ).empty_table()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as bytes, with the end-of-document id appended."""
        ids = self._encode_by_word(texts) if self._by_word else self._encode_each(texts)
        return pc.binary_join_element_wise(ids.cast(pa.binary()), self._end, b"")

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        strings = texts.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        ids, offsets = array("I"), [0]
        for start in range(0, len(strings), _TEXTS_PER_CALL):
            batch = strings[start : start + _TEXTS_PER_CALL]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                offsets.append(len(ids))
        return to_binary_array(
            np.array(ids, ID_TYPE), np.array(offsets) * ID_TYPE.itemsize
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = get_bytes_and_offsets(texts)
        word_offsets = _word_boundaries(data.tobytes(), text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = get_bytes_and_offsets(
            self._look_up(words.dictionary).take(words.indices)
        )
        return to_binary_array(
            ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, encoding only the cache misses."""
        indices = pc.index_in(self._known["word"], words)
        hit_indices = indices.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(indices.is_valid())
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_ids = self._encode_each(words.take(miss_indices))
        if self._known.nbytes < _CACHE_BYTES:
            new_entries = pa.table({"word": words.take(miss_indices), "ids": new_ids})
            self._known = pa.concat_tables([self._known, new_entries])
        input_order = np.argsort(np.concatenate([hit_indices, miss_indices]))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(input_order)


def _word_boundaries(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets of text boundaries, whitespace runs and punctuation after a letter."""

    def build_mask(characters: str) -> np.ndarray:
        table = bytes(chr(byte) in characters for byte in range(256))
        return np.frombuffer(data.translate(table), bool)

    is_space, is_letter, is_punct = (
        build_mask(" \n"),
        build_mask(string.ascii_letters),
        build_mask('!"#$%&)*,.:;?]'),
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_space[1:] & ~is_space[:-1]) | (
        is_punct[1:] & is_letter[:-1]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)

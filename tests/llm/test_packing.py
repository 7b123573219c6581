import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from platelake.llm.packing import assemble_sequences, pack_documents
from platelake.llm.tokens import Encoder, Vocabulary, word_vocabulary
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    prose,
    table,
    with_clashing_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"aZ9 \n\t.,!'\"=<|%sΣİé😀\xa0\x85\x1c",
    "'re",
    "<|endoftext|>",
    "\N{COMBINING ACUTE ACCENT}",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")
).map("".join)


def ids_in(data):
    return np.frombuffer(data, "<u4").tolist()


def reference_encoder(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        vocabulary.end_id,
    ]


@pytest.fixture(scope="module")
def encoders():
    return Encoder(word_vocabulary()), reference_encoder(word_vocabulary())


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1))
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, reference = encoders
    assert list(map(ids_in, encoder.encode(pa.array(texts)).to_pylist())) == list(
        map(reference, texts)
    )


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_packing_is_lossless_and_contiguous(spark, name, by_word):
    vocabulary = Vocabulary.from_file(name, 2, by_word)
    texts = (
        [prose(seed, seed * 3) for seed in range(40)]
        + EDGE_CASE_TEXTS
        + [prose(0, 60_000)]
    )
    docs = with_clashing_columns(
        documents(spark, texts).repartition(5), "ids part offset"
    )
    pieces = (
        pack_documents(docs, vocabulary, length=64)
        .orderBy("sequence_id", "offset")
        .collect()
    )

    tokens_by_doc = [[] for _ in texts]
    global_offset = 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(global_offset, 64)
        assert 0 < piece.length == len(ids_in(piece.ids)) <= 64 - piece.offset
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += ids_in(piece.ids)
        global_offset += piece.length
    assert tokens_by_doc == list(map(reference_encoder(vocabulary), texts))
    assert all(piece.doc_tokens == len(tokens_by_doc[piece.doc_id]) for piece in pieces)


def test_packs_null_and_duplicate_keys_and_pads_last_sequence(spark):
    docs = table(
        spark, "doc_id bigint, text string", [(1, "a b"), (1, "a b"), (None, None)]
    )
    pieces = pack_documents(docs, word_vocabulary(), length=4)
    first, last = collect_sorted(
        assemble_sequences(pieces, 4, padding_id=7), "sequence_id"
    )
    ids = reference_encoder(word_vocabulary())("a b")
    assert ids_in(first["ids"] + last["ids"]) == [*ids, *ids, 2, 7]
    assert (first["n_tokens"], last["n_tokens"]) == (4, 3)
    assert [tuple(boundary.values()) for boundary in last["boundaries"]] == [
        (0, 2, 1, 1),
        (2, 1, None, 0),
    ]


def test_handles_empty_input(spark):
    assert pack_documents(documents(spark), word_vocabulary()).isEmpty()

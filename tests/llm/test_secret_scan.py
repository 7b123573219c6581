"""Tests for secret detection and redaction. All credentials in this module are fake."""

import hashlib
import math
import random
import re

import pytest

from platelake.llm.automata import infer_automaton, log_likelihood
from platelake.llm.queries import document_secrets
from platelake.llm.secret_scan import (
    infer_corpus_grammar,
    find_secrets,
    infer_grammar,
    known_format_examples,
    extract_pattern_examples,
    redact_secrets,
)
from platelake.llm.token_formats import generate_synthetic_tokens
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    prose,
    table,
    with_clashing_columns,
)

HEX_SECRET = "3f9a0c1e5b7d2486ace013579bdf2468"
PREFIXED_TOKEN = "ghp_Zk3Qw8Lm2Xv9Tb4Nc7Rj1Hy6Pd5Sf0GaUe2W"


@pytest.fixture(scope="module")
def grammar(spark):
    return infer_corpus_grammar(
        documents(
            spark, [*EDGE_CASE_TEXTS, f"token = {HEX_SECRET}", "password: changeme"]
        )
    )


def extract_spans(row):
    return [(span["kind"], span["start"], span["end"]) for span in row["spans"]]


def reference_spans(text):
    keywords = "password|passwd|secret|token|api_?key"
    assignment_pattern = rf"""(?ai)({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_state_merging_recovers_grammar_with_loop():
    rng = random.Random(0)
    repeat_counts = [int(-math.log2(1 - rng.random())) for _ in range(2_000)]
    automaton = infer_automaton(
        ["k" + "ab" * count + "z" for count in repeat_counts], "abkz"
    )
    assert len(automaton) == 4
    assert log_likelihood(automaton, "k" + "ab" * 30 + "z") == pytest.approx(
        -31, rel=0.1
    )
    assert log_likelihood(automaton, "kbaz") < -20


def test_pattern_spans_match_regex_reference(spark, grammar):
    rng = random.Random(0)
    fragments = [
        "Token",
        "API_KEY",
        "passwd",
        "to\N{KELVIN SIGN}en",
        "AKIA",
        "ABCD1234",
        HEX_SECRET[:12],
        *"=:\"' é😀\n.x",
    ]
    texts = [
        "".join(rng.choices(fragments, k=150)) for _ in range(300)
    ] + EDGE_CASE_TEXTS * 2
    texts += [f"{prose(0, 300_000)} secret={HEX_SECRET}", "token=token = abcdefgh"]
    actual = collect_sorted(
        find_secrets(with_clashing_columns(documents(spark, texts), "spans"), grammar)
    )
    for row in actual:
        assert [
            span for span in extract_spans(row) if "like_" not in span[0]
        ] == reference_spans(row["text"])
    assert {kind for row in actual for kind, _, _ in extract_spans(row)} >= {
        "assign",
        "access",
        "hex",
    }
    assert find_secrets(documents(spark), grammar).isEmpty()


def test_assignment_span_starts_at_keyword(spark, folder):
    texts = [f'😀 Token = "{HEX_SECRET}"', "passwd=short", None]
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    expected = ["assign:2:43,hex:11:43", "", ""]
    for row, spans in zip(
        collect_sorted(document_secrets(spark, folder)), expected, strict=True
    ):
        assert row["spans"] == spans
        assert row["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()


def test_recall_and_false_positive_rate_on_held_out_tokens(spark, grammar):
    examples = list(generate_synthetic_tokens(per_kind=100, seed=1))
    actual = collect_sorted(
        find_secrets(
            documents(spark, [f"See {example[2]}, then." for example in examples]),
            grammar,
        )
    )
    flagged = {True: [], False: []}
    for (_, is_secret, _), row in zip(examples, actual):
        # A 24-digit number matches the hex pattern regardless of the grammar.
        baseline_spans = [] if is_secret else reference_spans(row["text"])
        flagged[is_secret].append(extract_spans(row) != baseline_spans)
    assert sum(flagged[True]) >= 0.9 * len(flagged[True])
    assert sum(flagged[False]) <= 0.005 * len(flagged[False])


def test_long_benign_tokens_are_not_flagged(spark, grammar):
    text = """Donaudampfschifffahrtsgesellschaft AbstractSingletonProxyFactoryBean
        MAX_BROADCAST_BYTES_LIMIT
        https://docs.example.org/en/latest/user-guide/index.html 3.14159265358979323846
        XMLHttpRequestEventTarget spark.sql.adaptive.skewJoin.enabled report_2024-11-18_final.pdf
        123e4567-e89b-12d3-a456-426614174000 getElementsByClassName state-of-the-art-results"""
    (row,) = collect_sorted(
        find_secrets(documents(spark, [f"{text} {'z' * 5_000}"]), grammar)
    )
    assert row["spans"] == []


def test_infers_new_format_from_labelled_examples(spark):
    rng = random.Random(0)
    tokens = [
        "+".join(f"{rng.randrange(1_000):03}" for _ in range(7)) for _ in range(101)
    ]
    schema = "kind string, is_secret boolean, token string"
    invalid_rows = [
        ("pin", True, None),
        (None, True, "x"),
        ("pin", None, "x"),
        ("pin", True, "not a token"),
    ]
    examples = table(
        spark, schema, [("pin", True, token) for token in tokens[1:]] + invalid_rows
    )
    extended_grammar = infer_grammar(known_format_examples(spark).unionByName(examples))
    docs = documents(spark, tokens[:1])
    assert extract_spans(collect_sorted(find_secrets(docs, extended_grammar))[0]) == [
        ("like_pin", 0, 27)
    ]
    with pytest.raises(ValueError):
        infer_grammar(examples)


def test_pattern_examples_exclude_placeholder_values(spark):
    docs = documents(
        spark,
        ["password: ChangeMe123 secret=YOUR_SECRET token=123456", "passwd=a1B2c3D4"],
    )
    assert [row.token for row in extract_pattern_examples(docs).collect()] == [
        "a1B2c3D4"
    ]


def test_redaction_replaces_each_secret_once(spark, grammar):
    texts = [
        f'😀 token = "{HEX_SECRET}" and {PREFIXED_TOKEN}.',
        HEX_SECRET,
        *EDGE_CASE_TEXTS,
    ]
    docs = with_clashing_columns(documents(spark, texts), "spans")
    redacted_df = redact_secrets(docs, grammar)
    assert redacted_df.columns == docs.columns
    expected = ['😀 token = "[SECRET]" and [SECRET].', "[SECRET]", *EDGE_CASE_TEXTS]
    assert [row["text"] for row in collect_sorted(redacted_df)] == expected

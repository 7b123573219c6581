import math
import re
from collections import Counter

import numpy as np
import pytest

from platelake.llm import character_model
from platelake.llm.character_model import ORDER
from platelake.llm.language import identify_language, train_language_models
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted,
    documents,
    prose,
    table,
    with_clashing_columns,
)

LABELLED_ROWS = [
    (prose(seed, 60, lang), lang) for lang in SYLLABLES for seed in range(60)
]


def make_labelled_df(spark, rows):
    return table(spark, "text string, lang string", rows)


@pytest.fixture(scope="module")
def models(spark):
    edge_cases = [
        (None, "north"),
        ("", "silent"),
        ("123", "silent"),
        ("unlabelled words", None),
    ]
    training_df = with_clashing_columns(
        make_labelled_df(spark, LABELLED_ROWS + edge_cases), "label gram held_back"
    )
    return train_language_models(training_df)


def reference_ngrams(text):
    padded = " " * (ORDER - 1) + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[start : start + ORDER] for start in range(len(padded) - ORDER + 1)]


def reference_cross_entropy(training_texts, text):
    counts = {
        ORDER: Counter(
            ngram for doc in training_texts for ngram in reference_ngrams(doc)
        )
    }
    for order in range(ORDER - 1, 0, -1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def kneser_ney_probability(ngram):
        if not ngram:
            return 2**-12
        order_counts = counts[len(ngram)]
        context_counts = [
            count for other, count in order_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return kneser_ney_probability(ngram[1:])
        n1, n2 = (list(order_counts.values()).count(frequency) for frequency in (1, 2))
        discount = (n1 + 1) / (n1 + 2 * n2 + 2)
        backoff = discount * len(context_counts) * kneser_ney_probability(ngram[1:])
        return (max(order_counts[ngram] - discount, 0) + backoff) / sum(context_counts)

    return np.mean(
        [-math.log2(kneser_ney_probability(ngram)) for ngram in reference_ngrams(text)]
    )


def test_cross_entropy_matches_kneser_ney_reference(spark, models):
    texts = [prose(900, 12, "south").upper(), "Fjord, 42 quizzes!", "ą"]
    for row in collect_sorted(identify_language(documents(spark, texts), models)):
        expected = {
            lang: reference_cross_entropy(
                [text for text, label in LABELLED_ROWS if label == lang], row["text"]
            )
            for lang in SYLLABLES
        }
        assert row["language"] == min(expected, key=expected.get)
        assert row["cross_entropy"] == pytest.approx(min(expected.values()))


def test_identifies_held_out_texts_and_rejects_unknown_languages(spark, models):
    known = [
        (prose(seed, seed % 40 + 3, lang), lang)
        for lang in SYLLABLES
        for seed in range(100, 160)
    ]
    unknown = [
        "the quick brown fox jumps over the lazy dog",
        "съешь же ещё этих мягких булок",
    ]
    actual = collect_sorted(
        identify_language(
            documents(spark, [text for text, _ in known] + unknown), models
        )
    )
    assert [row["language"] for row in actual[:-2]] == [lang for _, lang in known]
    assert [row["rejected"] for row in actual] == [False] * len(known) + [True, True]
    assert all(0 <= row["score"] <= 1 for row in actual)


def test_long_text_is_scored_without_truncation(spark, models):
    text = f"{prose(1, 100_000, 'north')} {prose(2, 400_000, 'east')}"
    (row,) = collect_sorted(identify_language(documents(spark, [text]), models))
    assert (row["language"], row["n_symbols"]) == ("east", len(text) + 1)


def test_handles_edge_case_rows(spark, models):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_TEXTS), "Score")
    actual = collect_sorted(identify_language(docs.union(docs), models))
    assert actual[::2] == actual[1::2]
    for row in actual:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (row["language"] in SYLLABLES) == has_letter
        assert has_letter or (row["language"], row["score"], row["rejected"]) == (
            "und",
            0,
            True,
        )
        assert row["_result"] == row["with.dot"] == "mine" and "Score" not in row
    assert identify_language(documents(spark), models).isEmpty()


def test_ties_are_broken_by_language_name(spark):
    tied_models = train_language_models(
        make_labelled_df(spark, [("same words", "b"), ("same words", "a")])
    )
    (row,) = collect_sorted(
        identify_language(documents(spark, ["some words"]), tied_models)
    )
    assert (row["language"], row["score"]) == ("a", 0.5)


def test_language_is_undetermined_without_training_data(spark):
    result_df = identify_language(
        documents(spark, ["words", ""]),
        train_language_models(make_labelled_df(spark, [])),
    )
    assert [
        (row["language"], row["rejected"]) for row in collect_sorted(result_df)
    ] == [
        ("und", False),
        ("und", True),
    ]


def test_pruned_models_respect_max_ngrams_and_stay_normalized(spark):
    pruned = train_language_models(
        make_labelled_df(spark, LABELLED_ROWS), max_ngrams=500
    ).models
    assert pruned.keys() == SYLLABLES.keys()
    assert sum(len(ngrams[0]) for ngrams, _ in pruned.values()) <= 500
    continuations = np.array(
        [[*map(ord, " la"), last] for last in range(1, 2**12 + 1)], np.uint32
    )
    assert character_model.probabilities(
        pruned["south"], continuations
    ).sum() == pytest.approx(1)

import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import raise_error

from platelake.llm import licenses
from platelake.llm.licenses import default_rules, parse_rules, scan_licenses
from tests.inspection import get_physical_plan
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    prose,
    with_clashing_columns,
)

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": ["cc-by-nc-nd"],
    "Creative Commons Namensnennung - Nicht kommerziell": ["cc-by-nc"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GNU Affero General Public License, Version 3": ["agpl-3"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    "Dual: GPLv2 or the Mozilla Public License 2.0. Tous droits réservés.": [
        "all-rights-reserved",
        "gpl-2",
        "mpl-2",
    ],
    "Er fuhr mit dem Apache zum MIT, ohne Lizenz.": [],
    "thunder the mit licenses, acc by nc": [],
    "in the public doma\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}n": [],
}


def reference_scan(text, rules):
    """Apply every rule without the keyword prefilter and resolve overlapping matches pairwise."""
    words = re.findall(
        r"[a-z0-9\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )
    normalized = " ".join(words)
    matches = sorted(
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()) + 1,
            priority,
        )
        for priority, rule in enumerate(rules)
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", normalized)
    )
    outermost = [
        a
        for a in matches
        if not any(b[0] <= a[0] and a[1] <= b[1] and a[:2] != b[:2] for b in matches)
    ]
    detections = [
        a
        for a in outermost
        if not any(b[0] < a[1] and a[0] < b[1] and b[2] < a[2] for b in outermost)
    ]
    return len(words), matches, detections


def assert_matches_reference(docs, rules):
    for row in collect_sorted(scan_licenses(docs, rules)):
        actual = [
            [tuple(match.values())[:3] for match in row[name]]
            for name in ("matches", "detections")
        ]
        assert (row["n_words"], *actual) == reference_scan(row["text"], rules)


def test_assigns_most_specific_license_label(spark):
    actual = collect_sorted(scan_licenses(documents(spark, NOTICES)))
    assert {row["text"]: row["licenses"] for row in actual} == NOTICES
    assert all((0 < row["score"] <= 1) == bool(row["licenses"]) for row in actual)


@settings(
    max_examples=15,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.data())
def test_every_match_contains_a_keyword_and_all_required_words(data):
    for rule in default_rules():
        example = data.draw(st.from_regex(rule.pattern, fullmatch=True))
        assert set(example.split()) & set(rule.keywords), rule
        assert set(example.split()) >= set(rule.required_words), rule


@pytest.mark.parametrize(
    ("pattern", "required"),
    [
        ("cc by nc", "cc by nc"),
        ("(a|b (c|d) e) under (the )?mit", "under"),
        ("for non ?commercial uses? licen[sc]e x* 2", "for 2"),
        ("a [(|] b(?! c d) é", "a"),
        *[
            (regex, "")
            for regex in ("a b|c", "(?x) a b", "a {0}b", r"a \(b|c\)", "a [[b] c ]")
        ],
    ],
)
def test_required_words_include_only_mandatory_literals(pattern, required):
    (rule,) = parse_rules(f"label keyword {pattern}")
    assert rule.required_words == required.split()


def test_common_words_do_not_trigger_regex_scan(spark, monkeypatch):
    monkeypatch.setattr(
        licenses, "ascii_lower", lambda text: raise_error(text).cast("string")
    )
    texts = [
        "Er kam mit hundert Leuten.",
        "The government funds European research.",
        "",
        None,
    ]
    actual = collect_sorted(scan_licenses(documents(spark, texts * 2)))
    assert [(row["n_words"], row["matches"]) for row in actual] == [
        (n_words, []) for n_words in (5, 5, 0, 0) * 2
    ]


def test_mit_variants_pass_keyword_prefilter(spark):
    texts = [
        "Governed by an MIT-style licence",
        "Released under MIT",
        "MIT No Attribution",
        "MIT-0 licence",
        *[f"MIT/X11 {word}" for word in ("license", "licence", "licensed", "licenced")],
    ]
    assert_matches_reference(documents(spark, texts), default_rules())


def test_overlap_suppression_matches_brute_force_reference(spark):
    rules = parse_rules(
        "one a a b\ntwo b b( c)+\nthree c (a|b) b c\nfour a,c [ac]\nfive b a b"
    )
    rng = random.Random(0)
    texts = [" ".join(rng.choices("aAbbcx", k=size)) for size in range(120)]
    assert_matches_reference(documents(spark, texts), rules)


def test_handles_edge_case_rows(spark):
    docs = documents(spark, [*EDGE_CASE_TEXTS * 2, *NOTICES, "\n".join(NOTICES)])
    assert_matches_reference(
        with_clashing_columns(docs, "matches score start label"), default_rules()
    )
    assert_matches_reference(docs, [])
    assert scan_licenses(documents(spark)).isEmpty()


def test_word_separators_match_reference(spark):
    characters = [*map(chr, range(0x180)), "\N{LINE SEPARATOR}", "中", "😀"]
    texts = [f"{char}CC{char}BY{char}{char}NC{char}" for char in characters]
    assert_matches_reference(
        documents(spark, [*texts, *characters, None, ""]), default_rules()
    )


def test_separator_character_classes_contain_no_ranges(spark):
    plan = get_physical_plan(scan_licenses(documents(spark, NOTICES), []))
    char_classes = re.findall(r"\[\^(.*?)\]\+", plan)
    assert char_classes and not any("-" in char_class for char_class in char_classes)


def test_rlike_prefilter_preserves_whole_word_matching(spark):
    texts = [
        "nc acc by nc",
        "nc cc by ncx",
        "acc by nc cc by nc",
        "Er kam mit",
        "mit",
        None,
    ]
    docs = documents(spark, texts * 2)
    assert "RLIKE(" in get_physical_plan(scan_licenses(docs)).upper()
    assert_matches_reference(docs, default_rules())


def test_handles_long_text_with_many_matches(spark):
    (row,) = collect_sorted(
        scan_licenses(documents(spark, [prose(0, 200_000) + " CC-BY-NC-ND" * 20_000]))
    )
    assert (row["n_words"], len(row["matches"]), len(row["detections"])) == (
        280_000,
        40_000,
        20_000,
    )
    assert (row["licenses"], row["detections"][-1]["end"]) == (["cc-by-nc-nd"], 280_000)

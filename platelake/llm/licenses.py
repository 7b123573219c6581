"""Finding license statements with ordered signature rules, in built-in functions only.

A text is split into words once. Only the rules whose keywords it has are tried on it, so most texts
meet no rule at all. Where matches overlap, the longer or the earlier rule prevails.

Words are the runs of ASCII letters, digits and non-ASCII characters, with A to Z in lower case.
"""

import json
import re
from collections.abc import Callable, Sequence
from functools import cache
from importlib.resources import files
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    arrays_overlap,
    coalesce,
    exists,
    flatten,
    forall,
    from_json,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from platelake.functions.evaluation import let
from platelake.llm.columns import ascii_lower, text_or_empty, with_fields

# Java looks listed characters up in a table, whereas ranges cost a chain of calls per character.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_PATTERN_MACROS = {"<v>": "(version |ver |v ?)?", "<license>": "licen[sc]e"}
_RULES_SCHEMA = """array<struct<
    label: string, keywords: array<string>, pattern: string, confidence: double, priority: int,
    whole_words: string, required_words: array<string>
>>"""


class LicenseRule(NamedTuple):
    """A `pattern` over words joined by single spaces. Every match has one of `keywords`."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    confidence: float

    @property
    def required_words(self) -> list[str]:
        """ASCII words that every match has: those spelt out in the pattern, outside any group.

        A pattern with escapes, flags, counted repeats, nested classes or alternatives at its top
        level is not analysed and requires none.
        """
        outline = re.sub(r"\[[^][]+\]", ".", self.pattern)
        if re.search(r"[][\\{]|\(\?[-\w]", outline):
            return []
        for _ in range(outline.count("(")):
            outline = re.sub(r"\([^()]*\)", ".", outline)
        if "|" in outline:
            return []
        pieces = re.sub(r".[?*]", ".", outline).split(" ")
        return [piece for piece in pieces if piece.isascii() and piece.isalnum()]


@cache
def default_rules() -> tuple[LicenseRule, ...]:
    """The rules in `license_rules.txt`, in order of priority."""
    return parse_rules(
        files(__package__).joinpath("license_rules.txt").read_text(encoding="utf-8")
    )


def parse_rules(listing: str) -> tuple[LicenseRule, ...]:
    """Rules from a text in the form of `license_rules.txt`."""
    rules, confidence = [], 1.0
    for line in map(str.strip, listing.splitlines()):
        if line.startswith("["):
            confidence = float(line.strip("[]").split()[-1])
        elif line and not line.startswith("#"):
            label, keywords, pattern = line.split(maxsplit=2)
            for shorthand, meaning in _PATTERN_MACROS.items():
                pattern = pattern.replace(shorthand, meaning)
            rules.append(
                LicenseRule(label, tuple(keywords.split(",")), pattern, confidence)
            )
    return tuple(rules)


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] | None = None, text: str = "text"
) -> DataFrame:
    """Add what each whole text says about licenses, replacing any columns of these names.

    - `n_words`: the number of its words.
    - `matches`: every match of every rule, by position: `start` and exclusive `end` in words from
      0, and the rule's `priority` (its place in `rules`), `label` and `confidence`.
    - `detections`: the matches that prevail. First those inside a longer match are suppressed, then
      those that overlap a remaining match of an earlier rule.
    - `licenses`: the detections' distinct labels, sorted.
    - `score`: their highest confidence, or 0.

    Null and empty texts have no words and no matches. Repeated rows repeat their result.
    """
    rules = default_rules() if rules is None else rules
    whole = text_or_empty(text)

    def scan(words: Column) -> Column:
        keywords = sorted({keyword for rule in rules for keyword in rule.keywords})
        present = array_intersect(words, _array_literal(keywords, "array<string>"))
        matches = let(
            present,
            lambda found: _find_matches(
                whole, _filter_candidate_rules(found, words, rules)
            ),
        )
        return let(matches, lambda found: _build_report(words, found))

    # Folding all case is quicker than folding A to Z, and finds as many words and all keywords.
    return with_fields(docs, let(_words(lower(whole)), scan))


def _array_literal(value: list, data_type: str) -> Column:
    """A long list as a single literal, which keeps the plan small."""
    return from_json(lit(json.dumps(value)), data_type)


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _filter_candidate_rules(
    keywords: Column, words: Column, rules: Sequence[LicenseRule]
) -> Column:
    """The rules that have one of the `keywords` and require nothing beyond the text's `words`.

    Many keywords are everyday words, so they alone would send ordinary texts through the patterns.
    Each rule also gets a pattern for `whole_words` only.
    """
    records = [
        {
            **rule._asdict(),
            "priority": place,
            "whole_words": f"(?<![^ ])(?:{rule.pattern})(?![^ ])",
            "required_words": rule.required_words,
        }
        for place, rule in enumerate(rules)
    ]

    def may_match(rule: Column) -> Column:
        has_all = forall(
            rule["required_words"], lambda word: array_contains(words, word)
        )
        return arrays_overlap(rule["keywords"], keywords) & has_all

    return when(
        size(keywords) > 0, F.filter(_array_literal(records, _RULES_SCHEMA), may_match)
    )


def _find_matches(text: Column, rules: Column) -> Column:
    """All matches of the rules, by position. Without rules, the text is not looked at."""

    def matches_of(rule: Column, spaced: Column) -> Column:
        # Brackets cannot occur in words, so they mark where matches start and end.
        marked = split(regexp_replace(spaced, rule["whole_words"], lit("<$0>")), " ")
        return let(
            marked,
            lambda words: zip_with(
                array_compact(
                    transform(words, lambda it, at: when(it.startswith("<"), at))
                ),
                array_compact(
                    transform(words, lambda it, at: when(it.endswith(">"), at))
                ),
                lambda first, last: struct(
                    first.alias("start"),
                    (last + 1).alias("end"),
                    *[
                        rule[name].alias(name)
                        for name in ("priority", "label", "confidence")
                    ],
                ),
            ),
        )

    def of_all(chosen: Column) -> Column:
        def of_occurring(spaced: Column) -> Column:
            # Many rules fail despite their words, and searching costs far less than locating.
            occurring = F.filter(
                chosen, lambda rule: regexp_like(spaced, rule["pattern"])
            )
            return transform(occurring, lambda rule: matches_of(rule, spaced))

        by_rule = let(array_join(_words(ascii_lower(text)), " "), of_occurring)
        return when(size(chosen) > 0, sort_array(flatten(by_rule))).otherwise(array())

    return let(rules, of_all)


def _build_report(words: Column, matches: Column) -> Column:
    return let(
        _resolve_overlaps(matches),
        lambda detections: struct(
            size(words).cast("bigint").alias("n_words"),
            matches.alias("matches"),
            detections.alias("detections"),
            sort_array(array_distinct(detections["label"])).alias("licenses"),
            coalesce(array_max(detections["confidence"]), lit(0.0)).alias("score"),
        ),
    )


def _resolve_overlaps(matches: Column) -> Column:
    """Suppress by containment and then by priority.

    A rule starts at most one match per word, so a match can overlap only its nearest neighbours in
    the sorted list. That keeps a text of very many matches from comparing all pairs.
    """

    def length(match: Column) -> Column:
        return match["end"] - match["start"]

    def contains(other: Column, match: Column) -> Column:
        around = (other["start"] <= match["start"]) & (other["end"] >= match["end"])
        return around & (length(other) > length(match))

    def outranks(other: Column, match: Column) -> Column:
        overlaps = (other["start"] < match["end"]) & (match["start"] < other["end"])
        return overlaps & (other["priority"] < match["priority"])

    def unbeaten(
        among: Column, reach: Column, beats: Callable[[Column, Column], Column]
    ) -> Column:
        def survives(match: Column, index: Column) -> Column:
            near = F.slice(among, greatest(index - reach, lit(0)) + 1, 2 * reach + 1)
            return ~exists(near, lambda other: beats(other, match))

        return F.filter(among, survives)

    n_rules = size(array_distinct(matches["priority"]))
    return let(
        array_max(transform(matches, length)) * n_rules,
        lambda reach: let(
            unbeaten(matches, reach, contains),
            lambda outer: unbeaten(outer, reach, outranks),
        ),
    )

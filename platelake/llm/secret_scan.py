"""Detect and redact credentials in text using fixed regexes and inferred token formats.

Three regexes cover the simple cases. For the rest, each token is reduced to its shape (its
sequence of character classes), and a probabilistic automaton is inferred for each labelled kind
of token. A long token is flagged as a secret if its shape is far more likely under a credential
automaton than under any harmless one.
"""

import json
import re
import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, inline, lit, row_number, xxhash64
from pyspark.sql.types import StructType

from platelake.llm.automata import Automaton, infer_automaton, log_likelihood
from platelake.llm.batches import make_text_udf
from platelake.llm.columns import with_fields
from platelake.llm.spans import replaced
from platelake.llm.token_formats import generate_synthetic_tokens
from platelake.runtime import literal_table

MAX_EXAMPLES = 500
MAX_EXAMPLE_LENGTH = 256
MIN_EVIDENCE_BITS = 12.0
REDACTED = "[SECRET]"


class SecretPattern(NamedTuple):
    """A regex ending in the secret value (group 1), and the minimum length of that value."""

    expression: str
    min_length: int


PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        6,
    ),
    "access": SecretPattern(r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": SecretPattern(r"([0-9a-f]{24,})", 24),
}

_CANDIDATE_PATTERN = SecretPattern(
    r"([A-Za-z0-9][A-Za-z0-9+/_.-]{18,}[A-Za-z0-9]={0,2})", 20
)
_PLAIN_WORDS_PATTERN = (
    r"^([A-Z]?[a-z]++|[A-Z]++(?![a-z])|[_./-])*+[0-9]{0,4}$|^[0-9]++$"
)
_CHARACTER_CLASSES = {
    "0": string.digits,
    "f": "abcdef",
    "z": string.ascii_lowercase[6:],
}
_CHARACTER_CLASSES |= {"A": string.ascii_uppercase} | {char: char for char in "+/_.=-"}
_TO_SHAPE = {
    ord(char): symbol for symbol, chars in _CHARACTER_CLASSES.items() for char in chars
}
_RESULT_SCHEMA = """spans array<struct<
    kind: string, start: bigint, end: bigint, evidence: double, value_start: bigint>>"""


@dataclass(frozen=True)
class TokenGrammar:
    """Token shape automata, one per credential kind and one per harmless kind."""

    credentials: Mapping[str, Automaton]
    harmless: Mapping[str, Automaton]

    def judge(self, shape: str) -> tuple[float, str]:
        """Return the evidence score and the most likely credential kind.

        The score is the log-likelihood ratio, in bits, against the most likely harmless kind.
        """
        bits, kind = max(
            (log_likelihood(automaton, shape), kind)
            for kind, automaton in self.credentials.items()
        )
        return (
            bits
            - max(
                log_likelihood(automaton, shape) for automaton in self.harmless.values()
            ),
            kind,
        )


def known_format_examples(spark: SparkSession) -> DataFrame:
    """Return synthetic examples of published credential formats and of harmless tokens."""
    schema = StructType.fromDDL("kind string, is_secret boolean, token string")
    return literal_table(spark, schema, list(generate_synthetic_tokens()))


def extract_pattern_examples(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Extract regex-matched credentials as training examples of corpus-specific formats.

    Plain words and numbers are excluded because they carry no information about a format.
    """
    extract_udf = make_text_udf(
        _extract_pattern_tokens, "found array<struct<kind: string, token: string>>"
    )
    examples = docs.select(inline(extract_udf(text_col)["found"])).withColumn(
        "is_secret", lit(True)
    )
    return examples.filter(~col("token").rlike(_PLAIN_WORDS_PATTERN))


def infer_grammar(
    examples: DataFrame, max_examples: int = MAX_EXAMPLES
) -> TokenGrammar:
    """Infer an automaton per `kind` from rows of `kind`, `is_secret` and `token`.

    Each kind is fitted in its own task on at most `max_examples` distinct tokens, sampled by hash.
    Rows with nulls are dropped, as are tokens longer than `MAX_EXAMPLE_LENGTH` or with characters
    outside the candidate alphabet. At least one secret kind and one harmless kind must remain.
    """
    is_valid = col("token").rlike(rf"^[A-Za-z0-9+/_.=-]{{1,{MAX_EXAMPLE_LENGTH}}}\z")
    distinct_df = (
        examples.select("kind", "is_secret", "token")
        .dropna()
        .filter(is_valid)
        .distinct()
    )
    hash_window = Window.partitionBy("kind", "is_secret").orderBy(xxhash64("token"))
    ranked_df = distinct_df.withColumn("rank", row_number().over(hash_window))
    by_kind = ranked_df.filter(col("rank") <= max_examples).groupBy("kind", "is_secret")
    automata_df = by_kind.applyInArrow(
        _infer_kind_automaton, "kind string, is_secret boolean, automaton string"
    )
    automata = {True: {}, False: {}}
    for kind, is_secret, automaton in automata_df.collect():
        automata[is_secret][kind] = json.loads(automaton)
    if not all(automata.values()):
        raise ValueError("the examples must include both secret and harmless tokens")
    return TokenGrammar(automata[True], automata[False])


def infer_corpus_grammar(docs: DataFrame, text_col: str = "text") -> TokenGrammar:
    """Infer a grammar from the union of `known_format_examples` and `extract_pattern_examples`."""
    return infer_grammar(
        known_format_examples(docs.sparkSession).unionByName(
            extract_pattern_examples(docs, text_col)
        )
    )


def find_secrets(
    docs: DataFrame,
    grammar: TokenGrammar,
    text_col: str = "text",
    min_bits: float = MIN_EVIDENCE_BITS,
) -> DataFrame:
    """Scan each full text for secrets and add `spans`, replacing any column of that name.

    A span has a `kind`, a `start` and an exclusive `end` in code points. It covers the full match,
    so an assignment starts at its keyword; the secret itself starts at `value_start`.

    Each pattern independently yields its leftmost non-overlapping matches. The grammar scores
    every token of 20 or more characters not fully covered by the matched values. Tokens with at
    least `min_bits` of `evidence` are added, with the kind prefixed by 'like_'. Spans are sorted
    by start, then in `PATTERNS` order, with inferred spans last. Null and empty texts have no
    spans, and duplicate rows are preserved.
    """
    return with_fields(
        docs, make_text_udf(partial(_scan, grammar, min_bits), _RESULT_SCHEMA)(text_col)
    )


def redact_secrets(
    docs: DataFrame,
    grammar: TokenGrammar,
    text_col: str = "text",
    min_bits: float = MIN_EVIDENCE_BITS,
) -> DataFrame:
    """Replace each value detected by `find_secrets` with `REDACTED`, preserving all other data."""
    redacted_text = make_text_udf(partial(_redact, grammar, min_bits), "text string")(
        text_col
    )["text"]
    return docs.withColumn(text_col, coalesce(redacted_text, col(text_col)))


def shape_of(token: str) -> str:
    """Map each character in 0-9, a-f, g-z and A-Z to the symbol for its class."""
    return token.translate(_TO_SHAPE)


def _infer_kind_automaton(examples: pa.Table) -> pa.Table:
    automaton = infer_automaton(
        map(shape_of, examples["token"].to_pylist()), "".join(_CHARACTER_CLASSES)
    )
    group_key = examples.select(["kind", "is_secret"]).slice(0, 1)
    return group_key.append_column("automaton", pa.array([json.dumps(automaton)]))


def _iter_matches(
    pattern: SecretPattern, texts: pa.Array
) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) pairs, prefiltering the texts with Arrow's faster regex engine."""
    regex = re.compile(pattern.expression, re.ASCII)
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, pattern.expression)
    ).to_pylist():
        for match in regex.finditer(texts[row].as_py()):
            if len(match[1]) >= pattern.min_length:
                yield row, match


def _extract_pattern_tokens(texts: pa.Array) -> dict[str, object]:
    tokens_by_row = [[] for _ in range(len(texts))]
    for kind, pattern in PATTERNS.items():
        for row, match in _iter_matches(pattern, texts):
            tokens_by_row[row].append((kind, match[1]))
    return {"found": tokens_by_row}


def _scan(grammar: TokenGrammar, min_bits: float, texts: pa.Array) -> dict[str, object]:
    spans = [[] for _ in range(len(texts))]
    match_masks: dict[int, bytearray] = {}
    for kind, pattern in PATTERNS.items():
        for row, match in _iter_matches(pattern, texts):
            start, end = match.span(1)
            spans[row].append((kind, match.start(), end, None, start))
            if row not in match_masks:
                match_masks[row] = bytearray(len(match.string))
            match_masks[row][start:end] = b"\1" * (end - start)

    score_shape = cache(grammar.judge)
    for row, match in _iter_matches(_CANDIDATE_PATTERN, texts):
        start, end = match.span(1)
        if row not in match_masks or not all(match_masks[row][start:end]):
            evidence, kind = score_shape(shape_of(match[1]))
            if evidence >= min_bits:
                spans[row].append((f"like_{kind}", start, end, evidence, start))
    return {
        "spans": [sorted(row_spans, key=lambda span: span[1]) for row_spans in spans]
    }


def _redact(
    grammar: TokenGrammar, min_bits: float, texts: pa.Array
) -> dict[str, object]:
    """Redact a batch. Texts without secrets become null to avoid sending them back to the JVM."""
    spans = _scan(grammar, min_bits, texts)["spans"]
    value_spans = [
        sorted((value_start, end) for _, _, end, _, value_start in row_spans)
        for row_spans in spans
    ]
    rows = zip(texts, value_spans)
    return {
        "text": [
            replaced(text.as_py(), row_spans, REDACTED) if row_spans else None
            for text, row_spans in rows
        ]
    }

"""Language identification with interpolated Kneser-Ney character models.

Each language has its own model (Chen and Goodman, "An empirical study of smoothing techniques for
language modeling", 1998), trained with Spark on all labelled texts. A text is assigned the language
with the lowest cross-entropy (bits per character), and is rejected if that value is far above the
model's cross-entropy on held-out texts of the same language.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    floor,
    log2,
    percentile_approx,
    substring,
    xxhash64,
)

from platelake.llm import character_model
from platelake.llm.batches import chunks, iter_and_release_memory, make_text_udf
from platelake.llm.character_model import ORDER, CharacterModel
from platelake.llm.columns import text_or_empty, with_fields
from platelake.operators.joins import join_null_safe
from platelake.runtime import run_in_parallel, materialized

UNDETERMINED = "und"
MAX_NGRAMS = 2_000_000
FALSE_REJECTION_RATE = 0.001

_HOLDOUT_MODULUS = 10
# Bits per character allowed above the language's median cross-entropy, regardless of text length.
_TOPIC_MARGIN = 0.5
# Minimum spread for sparse calibration data: three standard deviations of a character's code length.
_MIN_SPREAD = 8.0
_RARITY_STEPS_PER_BIT = 8
_RESULT_SCHEMA = "language string, score double, cross_entropy double, n_symbols bigint, rejected boolean"


@dataclass(frozen=True)
class LanguageModels:
    """Per-language character models and their calibrated rejection thresholds.

    A text of n symbols is rejected when its cross-entropy exceeds its language's `usual_entropy`
    by more than a fixed margin plus `spread / sqrt(n)`. A language with no held-out texts has no
    `usual_entropy` entry and therefore no rejection threshold.
    """

    models: Mapping[str, CharacterModel]
    usual_entropy: Mapping[str, float] = field(default_factory=dict)
    spread: float = _MIN_SPREAD


def train_language_models(
    labelled: DataFrame,
    text: str = "text",
    language: str = "lang",
    max_ngrams: int = MAX_NGRAMS,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
) -> LanguageModels:
    """Train a model per language on the full text of every labelled row, including duplicates.

    All n-grams are counted, then pruned to at most `max_ngrams` by relative frequency within their
    language, which bounds the data collected and broadcast. Rejection is calibrated on a 10%
    holdout set with models trained on the other 90%, so that at most `false_rejection_rate` of the
    holdout would be rejected. No models are trained if the labelled texts contain no letters.
    """
    examples = labelled.where(col(language).isNotNull()).select(
        col(language).cast("string").alias("label"),
        text_or_empty(text).alias("text"),
        (xxhash64(text) % _HOLDOUT_MODULUS == 0).alias("held_back"),
    )
    partial_counts = examples.mapInArrow(
        _count_ngrams, "label string, held_back boolean, gram string, count bigint"
    )
    totals = partial_counts.groupBy("label", "gram").agg(
        expr("sum(count) AS in_all"),
        expr("sum(count) FILTER (WHERE NOT held_back) AS in_rest"),
    )
    with materialized(totals) as counts:
        final_models, calibration_models = run_in_parallel(
            labelled.sparkSession,
            lambda count_col: _fit_kneser_ney(counts, count_col, max_ngrams),
            ["in_all", "in_rest"],
        )
    medians, spread = _calibrate_rejection(
        calibration_models, examples.where("held_back"), false_rejection_rate
    )
    return replace(final_models, usual_entropy=medians, spread=spread)


def identify_language(
    docs: DataFrame, models: LanguageModels, text: str = "text"
) -> DataFrame:
    """Add the `predict_language` fields as columns, replacing any with the same names."""
    return with_fields(docs, predict_language(docs.sparkSession, models, text))


def predict_language(
    spark: SparkSession, models: LanguageModels, text: Column | str
) -> Column:
    """Return a struct column with the language prediction for the full text.

    - `language`: the language with the lowest cross-entropy, with ties broken by name.
    - `score`: its posterior probability, from 0 to 1, under a uniform prior over known languages.
    - `cross_entropy`, `n_symbols`: bits per symbol (letter or word end), and the symbol count.
    - `rejected`: whether the cross-entropy exceeds that language's rejection threshold.

    Null texts and texts without letters are labelled `und` with score 0 and rejected. If no models
    were trained, every text is `und`, but only null texts and texts without letters are rejected.
    """
    shared = spark.sparkContext.broadcast(vars(models))
    return make_text_udf(partial(_identify_languages, shared), _RESULT_SCHEMA)(text)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_and_release_memory(batches):
        groups = (
            pa.table(batch)
            .group_by(["label", "held_back"], use_threads=False)
            .aggregate([])
        )
        for group in groups.to_pylist():
            group_mask = pc.and_(
                *[pc.equal(batch[name], value) for name, value in group.items()]
            )
            for texts in chunks(batch["text"].filter(group_mask)):
                ngrams = character_model.extract_character_ngrams(texts)
                counts = np.bincount(ngrams.ids)
                yield pa.record_batch(
                    {
                        name: pa.repeat(value, len(counts))
                        for name, value in group.items()
                    }
                    | {
                        "gram": character_model.decode_ngrams(ngrams.distinct),
                        "count": counts,
                    }
                )


def _fit_kneser_ney(
    counts: DataFrame, count_col: str, max_ngrams: int
) -> LanguageModels:
    """Fit Kneser-Ney models from the highest-order n-gram counts in `count_col`."""
    highest_order = counts.select("label", "gram", col(count_col).alias("count")).where(
        "count > 0"
    )
    with materialized(
        _apply_discounting(_with_continuation_counts(highest_order))
    ) as ngrams:
        histogram = ngrams.groupBy("rarity").count().toPandas().sort_values("rarity")
        rarities_within_limit = histogram["rarity"][
            histogram["count"].cumsum() <= max_ngrams
        ]
        top_ngrams = ngrams.where(
            col("rarity") <= int(max(rarities_within_limit, default=-1))
        )
        ngrams_pdf = top_ngrams.toArrow().to_pandas().sort_values("gram")
    return LanguageModels(
        {
            label: character_model.build_model(
                group["gram"].values, group["probability"].values
            )
            for label, group in ngrams_pdf.groupby("label")
        }
    )


def _with_continuation_counts(highest_order: DataFrame) -> DataFrame:
    """Add lower-order n-grams with their continuation counts (distinct preceding characters)."""
    suffixes = array(*[substring("gram", -size, size) for size in range(2, ORDER + 1)])
    distinct_suffixes = highest_order.select(
        "label", explode(suffixes).alias("gram")
    ).distinct()
    lower_order = distinct_suffixes.groupBy(
        "label", substring("gram", 2, ORDER).alias("gram")
    ).count()
    return highest_order.unionByName(lower_order).withColumn("size", F.length("gram"))


def _apply_discounting(ngrams: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted conditional `probability` and `rarity` in its language."""
    n1 = count_if(col("count") == 1)
    n2 = count_if(col("count") == 2)
    order_stats = ngrams.groupBy("label", "size").agg(
        ((n1 + 1) / (n1 + 2 * n2 + 2)).alias("discount"), F.sum("count").alias("total")
    )
    # Each window partition has at most one row per character of the alphabet.
    context_window = Window.partitionBy("label", expr("left(gram, size - 1)"))
    probability = (col("count") - col("discount")) / F.sum("count").over(context_window)
    rarity = floor(log2(col("total") / col("count")) * _RARITY_STEPS_PER_BIT)
    return join_null_safe(ngrams, order_stats, ["label", "size"]).select(
        "label", "gram", probability.alias("probability"), rarity.alias("rarity")
    )


def _calibrate_rejection(
    models: LanguageModels, holdout: DataFrame, false_rejection_rate: float
) -> tuple[dict[str, float], float]:
    """Return each language's median cross-entropy and the spread for `false_rejection_rate`."""
    correct_predictions = identify_language(holdout, models).where(
        "language = label AND NOT rejected"
    )
    entropies = correct_predictions.select(
        "language", "cross_entropy", "n_symbols"
    ).dropna()
    with materialized(entropies) as scores:
        medians = scores.groupBy("language").agg(
            percentile_approx("cross_entropy", 0.5).alias("usual")
        )
        excess = expr("(cross_entropy - usual) * sqrt(n_symbols)")
        excess_quantile = percentile_approx(excess, 1.0 - false_rejection_rate)
        spread = (
            join_null_safe(scores, medians, ["language"])
            .agg(excess_quantile)
            .first()[0]
        )
        return dict(medians.collect()), max(spread or 0.0, _MIN_SPREAD)


def _identify_languages(shared: Broadcast, texts: pa.Array) -> dict[str, object]:
    language_models = LanguageModels(**shared.value)
    has_no_letters = ~pc.match_substring_regex(texts, r"\pL").to_numpy(
        zero_copy_only=False
    )
    undetermined = has_no_letters | (not language_models.models)
    labels = sorted(language_models.models) or [UNDETERMINED]

    ngrams = character_model.extract_character_ngrams(texts)
    n_symbols = np.diff(ngrams.offsets)
    bits = np.zeros((len(labels), len(texts)))
    for row, label in enumerate(sorted(language_models.models)):
        bits[row] = character_model.code_lengths(language_models.models[label], ngrams)
    best_index = bits.argmin(axis=0)
    min_bits = bits.min(axis=0)

    length = np.maximum(n_symbols, 1)
    medians = np.array(
        [language_models.usual_entropy.get(label, np.inf) for label in labels]
    )
    threshold = (
        medians[best_index] + _TOPIC_MARGIN + language_models.spread / np.sqrt(length)
    )
    return {
        "language": np.where(
            undetermined, UNDETERMINED, np.array(labels, object)[best_index]
        ),
        "score": np.where(undetermined, 0.0, 1 / np.exp2(min_bits - bits).sum(axis=0)),
        "cross_entropy": pa.array(min_bits / length, mask=undetermined),
        "n_symbols": n_symbols,
        "rejected": has_no_letters | (min_bits / length > threshold),
    }

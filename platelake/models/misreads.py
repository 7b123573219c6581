"""Predict the probability of a plate misread from manually reviewed reads."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_size,
    col,
    expr,
    sqrt,
    when,
    zeroifnull,
)

from platelake.functions.detection import confidence_pair
from platelake.functions.text import normalize_plate
from platelake.models.splits import split_by_time
from platelake.operators.detections import DETECTION_KEY, explode_detections
from platelake.operators.ranking import running_totals
from platelake.runtime import literal_table, union_all
from platelake.schemas import BOOLEAN, record
from platelake.sources.partitioned import save_all

_FIELDS = ("text", "confidences")
# Text length is one-hot encoded up to this value. Longer texts share the last category.
_MAX_PLATE_LENGTH = 10
_REGULARIZATION = 0.001
# Round scores because floating-point sums vary slightly with task completion order.
_SCORE_DIGITS = 6


def _build_features() -> Column:
    """Build the feature vector: plate and character uncertainty, text length and anomaly flags."""

    def encode_uncertainty(confidence: Column) -> list[Column]:
        valid_confidence = when(confidence.between(0, 100), confidence)
        return [sqrt(100 - valid_confidence), valid_confidence.isNull()]

    char_confidences = expr(
        "slice(plate.confidences, 3, array_size(plate.confidences))"
    )
    confidences = [*confidence_pair("plate.confidences"), array_min(char_confidences)]
    length_sql = f"least(coalesce(length(plate.text), 0), {_MAX_PLATE_LENGTH})"
    features = [
        *[
            feature
            for confidence in confidences
            for feature in encode_uncertainty(confidence)
        ],
        *[expr(f"{length_sql} = {length}") for length in range(_MAX_PLATE_LENGTH + 1)],
        normalize_plate("plate.text") != col("plate.text"),
        array_size(char_confidences) != F.length("plate.text"),
    ]
    return array_to_vector(
        array(*[zeroifnull(feature.cast("double")) for feature in features])
    )


def train_misread_model(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on rows with a `plate` and a `misread` label."""
    # Add one dummy example per class so the fit is defined even if all labels are the same.
    prior = literal_table(
        labelled.sparkSession, record(misread=BOOLEAN), [(True,), (False,)]
    )
    examples = union_all([labelled, prior]).select(
        _build_features().alias("features"),
        col("misread").cast("double").alias("label"),
    )
    estimator = LogisticRegression(
        regParam=_REGULARIZATION, standardization=False, tol=1e-4
    )
    return estimator.fit(examples)


def score_misreads(model: LogisticRegressionModel, reads: DataFrame) -> DataFrame:
    """Add the `probability` of a misread to rows that have a `plate`."""
    scored = model.transform(reads.withColumn("features", _build_features()))
    probability = F.round(vector_to_array(col("probability"))[1], _SCORE_DIGITS)
    return scored.select(*reads.columns, probability.alias("probability"))


def evaluate_scores(scored: DataFrame) -> DataFrame:
    """Return the review count, exact ROC AUC and Brier score for each `split`."""
    counts_by_score = (
        scored.groupBy("split", "probability")
        .agg(
            expr("count_if(misread) AS wrong"), expr("count_if(NOT misread) AS correct")
        )
        .withColumn("bucket", expr("floor(probability * 1000)"))
    )
    concordant_pairs = "sum(double(wrong) * (correct_so_far - correct / 2))"
    squared_errors = (
        "sum(wrong * pow(1 - probability, 2) + correct * pow(probability, 2))"
    )
    return (
        running_totals(counts_by_score, ["split"], ["probability"], ["correct"])
        .groupBy("split")
        .agg(
            expr("sum(wrong + correct) AS reviews"),
            expr(
                f"try_divide({concordant_pairs}, double(sum(wrong)) * sum(correct)) AS roc_area"
            ),
            expr(f"{squared_errors} / sum(wrong + correct) AS brier_score"),
        )
    )


def misread_model(
    reviews: DataFrame, frames: DataFrame, output_path: str, test_from: date
) -> DataFrame:
    """Train on the reviews before `test_from` and return every labelled review with its score.

    Writes the `model`, the `scores` of all detections in `frames`, and the `quality` metrics for
    the train and test splits under `output_path`.
    """
    labelled = split_by_time(
        reviews.filter("true_text IS NOT NULL"), test_from
    ).selectExpr(
        "review_id", "split", "NOT (plate.text <=> true_text) AS misread", "plate"
    )
    model_path = f"{output_path}/model"
    train_misread_model(labelled.filter("split = 'train'")).write().overwrite().save(
        model_path
    )
    model = LogisticRegressionModel.load(model_path)

    scored_reviews = score_misreads(model, labelled).drop("plate")
    scored_reads = score_misreads(model, explode_detections(frames, _FIELDS))
    save_all(
        output_path,
        scores=scored_reads.selectExpr(
            *DETECTION_KEY, "plate.text AS plate_text", "probability"
        ),
        quality=evaluate_scores(scored_reviews),
    )
    return scored_reviews

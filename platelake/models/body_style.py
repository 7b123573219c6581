"""Impute the body style when the recognizer did not provide one."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    lit,
    ln,
    lower,
    trim,
    try_divide,
)

from platelake.functions.detection import attribute, box_corners
from platelake.functions.geometry import Box
from platelake.models.splits import split_by_time
from platelake.operators.detections import DETECTION_KEY, explode_detections
from platelake.runtime import materialized
from platelake.sources.partitioned import save_all

# Aspect ratios are binned in 8% steps on two grids, the second offset by half a bin.
_ASPECT_RATIO_BIN_WIDTH = 0.08
_ASPECT_RATIO_BIN_OFFSETS = (0.0, 0.5)
_SMOOTHING = 0.1


def _feature_tokens() -> Column:
    """Build feature tokens from a detection's make, model and binned car box aspect ratio."""
    box = Box(*box_corners("plate.car.warpedBox"))
    scaled_log_ratio = (
        ln(F.abs(try_divide(box.height, box.width))) / _ASPECT_RATIO_BIN_WIDTH
    )
    make, model = (lower(trim(attribute(name))) for name in ("make", "model"))
    return array(
        concat_ws("/", lit("model"), make, model),
        *[
            concat_ws("/", lit(f"shape{offset}"), floor(scaled_log_ratio + offset))
            for offset in _ASPECT_RATIO_BIN_OFFSETS
        ],
    )


def train_body_style_model(labelled_df: DataFrame) -> PipelineModel:
    """Fit a naive Bayes classifier on rows with `plate` and `true_body_style`.

    The model is count-based, so it does not depend on how the input is partitioned. If the input
    is empty, the model always predicts 'unknown'.
    """
    with materialized(
        labelled_df.select(_feature_tokens().alias("clues"), "true_body_style")
    ) as examples:
        if examples.isEmpty():
            examples = labelled_df.sparkSession.sql(
                "SELECT array('none') AS clues, 'unknown' AS true_body_style"
            )
        label_indexer = StringIndexer(
            inputCol="true_body_style", outputCol="label", stringOrderType="alphabetAsc"
        ).fit(examples)
        vocab_size = examples.select(explode("clues")).distinct().count()
        stages = [
            CountVectorizer(
                inputCol="clues", outputCol="features", vocabSize=max(vocab_size, 1)
            ),
            NaiveBayes(smoothing=_SMOOTHING),
            IndexToString(
                inputCol="prediction",
                outputCol="predicted",
                labels=label_indexer.labels,
            ),
        ]
        return Pipeline(stages=stages).fit(label_indexer.transform(examples))


def with_body_style(model: PipelineModel, reads: DataFrame) -> DataFrame:
    """Add the `predicted` body style to rows that have a `plate`."""
    return model.transform(reads.withColumn("clues", _feature_tokens())).select(
        *reads.columns, "predicted"
    )


def predict_body_style(
    reviews: DataFrame, frames: DataFrame, output_dir: str, test_start_date: date
) -> DataFrame:
    """Train on reviews before `test_start_date` and return predictions for all labelled reviews.

    Writes three outputs to `output_dir`: the `model`, `predictions` for the cars in `frames` with
    no body style, and `quality` metrics for the train and test splits.
    """
    labelled_df = split_by_time(
        reviews.filter("true_body_style IS NOT NULL"), test_start_date
    ).select("review_id", "split", "true_body_style", "plate")
    model_path = f"{output_dir}/model"
    train_body_style_model(
        labelled_df.filter("split = 'train'")
    ).write().overwrite().save(model_path)
    model = PipelineModel.load(model_path)

    predictions_df = with_body_style(model, labelled_df).drop("plate")
    missing_style_df = explode_detections(frames).filter(
        attribute("has_car") & attribute("body_style").isNull()
    )
    accuracy = expr("avg(int(predicted = true_body_style)) AS accuracy")
    save_all(
        output_dir,
        predictions=with_body_style(model, missing_style_df).select(
            *DETECTION_KEY, "predicted"
        ),
        quality=predictions_df.groupBy("split").agg(
            count("*").alias("reviews"), accuracy
        ),
    )
    return predictions_df

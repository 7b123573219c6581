"""Train/test splits for reviewed reads."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from platelake.functions.times import utc_day


def split_by_time(reviews: DataFrame, test_from: date) -> DataFrame:
    """Add `split`: 'train' for reviews before the UTC date `test_from`, otherwise 'test'."""
    is_train = utc_day("reviewed_at") < test_from
    return reviews.withColumn("split", when(is_train, "train").otherwise("test"))

"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All
stages except the last preserve their input columns, including any extra ones. Empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, nullif

from platelake.functions.evaluation import with_pushdown_barrier
from platelake.llm import decontamination, jaccard, language, packing, secret_scan
from platelake.llm.columns import unique_column_name
from platelake.llm.corpus import load_benchmark, load_documents
from platelake.llm.tokens import word_vocabulary
from platelake.runtime import materialize_result


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by every language model and fill null `lang` with the prediction.

    The models are trained on documents with a non-null `lang`. Null texts and texts with no letters
    are always dropped; if no document has a `lang`, nothing else is. Duplicate rows are preserved.
    """
    prediction_col = unique_column_name(docs)
    prediction = language.predict_language(
        spark, language.train_language_models(docs), "text"
    )
    accepted = docs.withColumn(
        prediction_col, with_pushdown_barrier(prediction)
    ).filter(~col(prediction_col)["rejected"])
    predicted_lang = nullif(col(prediction_col)["language"], lit(language.UNDETERMINED))
    return accepted.withColumn("lang", coalesce("lang", predicted_lang)).drop(
        prediction_col
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest `doc_id` per near-duplicate cluster.

    Null IDs sort last. Null and blank texts are never treated as duplicates and are kept.
    """
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from the benchmark, or an entire shorter item.

    The whole document is dropped because answers tend to appear near their questions. Null and
    empty texts are kept.
    """
    return decontamination.drop_contaminated(docs, load_benchmark(spark, sf_dir))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars`. All rows are kept, and null texts stay null."""
    redacted = secret_scan.redact_secrets(docs, secret_scan.infer_corpus_grammar(docs))
    return redacted.withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all token IDs into sequence segments. A null text yields only the end token."""
    return packing.pack_documents(docs, word_vocabulary())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory.

    Each stage's output is materialized as Parquet in the shared directory and released once the
    next stage's output has been written.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 0:
            return load_documents(spark, sf_dir)
        _, stage = STAGES[num_stages - 1]
        return materialize_result(
            lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))

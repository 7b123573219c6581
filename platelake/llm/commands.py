"""Corpus jobs exposed through the CLI. Inputs are paths to Parquet tables."""

import json

from pyspark.sql import DataFrame, SparkSession

from platelake.llm import (
    chat,
    decontamination,
    fingerprints,
    jaccard,
    language,
    licenses,
    packing,
    secret_scan,
    sharding,
    urls,
)
from platelake.llm.parity import SimilarityConfig
from platelake.llm.tokens import Vocabulary, word_vocabulary
from platelake.storage import Location


def identify_language(spark: SparkSession, documents: str, labelled: str) -> DataFrame:
    """Add each document's language, using models trained on a table of `text` and `lang`."""
    models = language.train_language_models(spark.read.parquet(labelled))
    return language.identify_language(spark.read.parquet(documents), models)


def shard(
    spark: SparkSession, documents: str, shards: int, key: str = "doc_id"
) -> DataFrame:
    """Assign each document a stable shard and a slot within that shard."""
    return sharding.assign_shards(spark.read.parquet(documents), shards, key)


def compare_versions(spark: SparkSession, old: str, new: str) -> DataFrame:
    """Report which paragraphs differ between two corpus versions for each `doc_id`."""
    old_df = spark.read.parquet(old).selectExpr("doc_id", "text AS old")
    new_df = spark.read.parquet(new).selectExpr("doc_id", "text AS new")
    diff_df = fingerprints.compare_versions(
        old_df.join(new_df, "doc_id", "full"), "old", "new"
    )
    return diff_df.drop("old", "new")


def decontaminate(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    window: int = decontamination.WINDOW_SIZE,
) -> DataFrame:
    """Remove benchmark passages from the documents."""
    docs = spark.read.parquet(documents)
    benchmark_df = spark.read.parquet(benchmark)
    return decontamination.remove_contaminated_spans(docs, benchmark_df, window=window)


def judge_urls(spark: SparkSession, pages: str, labelled: str) -> DataFrame:
    """Allow or block each page, using a model trained on a table of `url` and `verdict`."""
    model = urls.train_url_model(spark.read.parquet(labelled))
    return urls.judge_urls(spark.read.parquet(pages), model)


def pack(
    spark: SparkSession,
    documents: str,
    length: int = packing.SEQUENCE_LENGTH,
    tokenizer: str = "",
    end_id: int = 2,
) -> DataFrame:
    """Pack documents into sequences using the word vocabulary or a tokenizer and end token ID."""
    custom_vocab = tokenizer and Vocabulary.from_file(tokenizer, end_id, folder=".")
    pieces = packing.pack_documents(
        spark.read.parquet(documents), custom_vocab or word_vocabulary(), length
    )
    return packing.assemble_sequences(pieces, length)


def deduplicate(
    spark: SparkSession, documents: str, words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one document from each group of near-duplicates."""
    return jaccard.drop_near_duplicates(
        spark.read.parquet(documents), SimilarityConfig(words, percent)
    )


def similar_pairs(
    spark: SparkSession, documents: str, members: str, words: int = 5, percent: int = 80
) -> DataFrame:
    """List near-duplicate pairs and write each document's text digest to a new directory."""
    result = jaccard.similar_pairs(
        spark.read.parquet(documents), SimilarityConfig(words, percent)
    )
    result.members.write.parquet(members)
    return result.pairs


def redact_secrets(spark: SparkSession, documents: str) -> DataFrame:
    """Replace credentials in the documents with a redaction marker."""
    docs = spark.read.parquet(documents)
    return secret_scan.redact_secrets(docs, secret_scan.infer_corpus_grammar(docs))


def format_chats(spark: SparkSession, conversations: str, tools: str) -> DataFrame:
    """Order and validate chat messages, given a JSON file of tool argument schemas."""
    schemas = json.loads(Location(spark, tools).read_text())
    return chat.format_chats(spark.read.parquet(conversations), schemas)


def scan_licenses(spark: SparkSession, documents: str) -> DataFrame:
    """Add the licenses mentioned in each document."""
    return licenses.scan_licenses(spark.read.parquet(documents))


COMMANDS = (
    identify_language,
    shard,
    compare_versions,
    decontaminate,
    judge_urls,
    pack,
    deduplicate,
    similar_pairs,
    redact_secrets,
    format_chats,
    scan_licenses,
)

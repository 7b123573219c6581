"""Corpus reports. Each runs one operator over a full table and flattens the result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from platelake.llm import (
    decontamination,
    jaccard,
    language,
    licenses,
    packing,
    secret_scan,
    sharding,
    urls,
)
from platelake.llm.columns import text_or_empty
from platelake.llm.corpus import load_benchmark, load_documents, load_pages
from platelake.llm.tokens import word_vocabulary
from platelake.llm.urls import ALLOW, BLOCK, UrlRule

SHARDS = 8
URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
# License rules whose matches are always reported, even when another rule takes precedence.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` third from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = load_documents(spark, data_dir).withColumn("held_out", held_out)
    models = language.train_language_models(docs.filter("NOT held_out"))
    return language.identify_language(docs, models).selectExpr(
        "doc_id",
        "held_out",
        "language AS lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard if one more shard were added."""
    text = text_or_empty("text")
    manifest = load_documents(spark, data_dir).select(
        "doc_id",
        (octet_length(text).cast("bigint") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded_df = sharding.assign_shards(manifest, SHARDS)
    return sharded_df.withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", SHARDS + 1)
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and the benchmark items matched."""
    contamination_df = decontamination.find_contamination(
        load_documents(spark, data_dir), load_benchmark(spark, data_dir)
    )
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "aggregate(spans, 0L, (total, span) -> total + span.end_word - span.start_word) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(spans) > 0 AS contaminated",
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to a model trained on rule-labelled pages."""
    pages = load_pages(spark, data_dir).select("page_id", "url")
    model = urls.train_url_model(urls.apply_rules(pages, URL_RULES))
    return urls.judge_urls(pages, model, URL_RULES).drop("url")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the training sequences, with a checksum."""
    chunks_df = packing.pack_documents(
        load_documents(spark, data_dir), word_vocabulary()
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    return jaccard.cluster_near_duplicates(load_documents(spark, data_dir))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the regex matches."""

    def format_spans(spans: Column | str) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(parts, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    docs = load_documents(spark, data_dir)
    kinds = list(secret_scan.PATTERNS)
    return secret_scan.find_secrets(
        docs, secret_scan.infer_corpus_grammar(docs)
    ).select(
        "doc_id",
        *[size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds],
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the positions of `BASE_PHRASES` matches."""
    patterns = [rule.pattern for rule in licenses.default_rules()]
    base_priorities = [patterns.index(phrase) for phrase in BASE_PHRASES]
    base_matches = F.filter(
        "matches", lambda match: match["priority"].isin(base_priorities)
    )
    scanned_df = licenses.scan_licenses(load_documents(spark, data_dir)).withColumn(
        "base", base_matches
    )
    return scanned_df.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.start)) AS first_word",
        "bigint(array_max(base.start)) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(base.label, licenses)), ',') AS labels",
        "score",
    )

"""Allowing or blocking web pages by their URL, in built-in functions only.

Hand-written rules decide where they fit. Elsewhere gradient-boosted trees do, which learn from
labelled URLs what blocked ones look like.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    inline,
    length,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    when,
    xxhash64,
)

from platelake.llm.boosting import BoostingParams, Tree, fit_trees, probability
from platelake.llm.columns import (
    ascii_lower,
    pack_into_struct,
    restored,
    text_or_empty,
    with_fields,
)
from platelake.operators.joins import broadcast_if_small
from platelake.runtime import materialize, materialized

ALLOW, BLOCK = "allow", "block"
MAX_EXAMPLES = 200_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Features that give the share of blocked URLs among those with the same part: the last one, two
# and three labels of the host, and the first folder of the path.
_TARGET_ENCODED_FEATURES = {
    "top_level_rate": "substring_index(host, '.', -1)",
    "domain_rate": "substring_index(host, '.', -2)",
    "site_rate": "substring_index(host, '.', -3)",
    "folder_rate": "regexp_extract(path, '^/[^/]*+/', 0)",
}
_LEXICAL_FEATURES = (
    "length",
    "host_length",
    "host_depth",
    "host_hyphens",
    "path_depth",
    "digit_ratio",
    "entropy",
    "parameters",
    "extension_length",
)


class UrlRule(NamedTuple):
    """A verdict for a host and all its subdomains, where the URL's path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """The trees, and for each rated feature a table of the block `rate` of each `part`."""

    trees: Sequence[Tree]
    rates: Mapping[str, DataFrame]


def extract_host(url: Column | str) -> Column:
    """What follows the first `://` up to `/`, `?` or `#`, with A to Z in lower case; else empty."""
    return ascii_lower(regexp_extract(text_or_empty(url), _HOST_AND_PATH_PATTERN, 1))


def extract_path(url: Column | str) -> Column:
    """What follows the host up to `?` or `#`; empty for null and without `://`."""
    return regexp_extract(text_or_empty(url), _HOST_AND_PATH_PATTERN, 2)


def apply_rules(
    pages: DataFrame, rules: Sequence[UrlRule], url: str = "url"
) -> DataFrame:
    """Add `host`, `path`, and the `rule` and `verdict` of the longest rule that fits, else null.

    Of equally long rules the first wins. The results replace any columns of their names.
    """
    ruled = _with_rule_verdict(pack_into_struct(pages, url=text_or_empty(url)), rules)
    return restored(ruled, ["host", "path", "rule", "verdict"])


def train_url_model(
    labelled: DataFrame,
    url: str = "url",
    verdict: str = "verdict",
    max_examples: int = MAX_EXAMPLES,
    boosting: BoostingParams = BoostingParams(),
) -> UrlModel:
    """Learn from the rows whose `verdict` is 'allow' or 'block'. Repeated rows count once.

    The statistics of host suffixes and folders cover all of them. The trees are fitted on at most
    `max_examples`, chosen by hash. An example sees the statistics of the other half of the URLs
    only, so its own label cannot leak into its features. Without labelled rows the model allows
    everything.
    """
    distinct = (
        labelled.filter(col(verdict).isin(ALLOW, BLOCK))
        .select(
            text_or_empty(url).alias("url"), (col(verdict) == BLOCK).alias("blocked")
        )
        .distinct()
    )
    halved = _with_host_and_path(distinct).withColumn(
        "half", pmod(F.hash("url"), lit(2))
    )
    with materialized(halved) as examples:
        rates = _split_by_feature(materialize(_compute_block_rates(examples)))
        one_in = max(-(-examples.count() // max_examples), 1)
        sample = examples.filter(xxhash64("url") % one_in == 0)
        bounded = sample.orderBy(xxhash64("url"), "blocked").limit(max_examples)
        described = _with_features(bounded, rates, expr("half_rates[1 - half]"))
        with materialized(described) as features:
            trees = fit_trees(
                features,
                [*_LEXICAL_FEATURES, *_TARGET_ENCODED_FEATURES],
                "blocked",
                boosting,
            )
    return UrlModel(trees, rates)


def judge_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[UrlRule] = (), url: str = "url"
) -> DataFrame:
    """Like `apply_rules`, with the model's `block_chance`, which decides where no rule fits.

    It blocks above one half. A null URL is judged as the empty one, repeated rows repeat their
    result, and an empty table stays empty.
    """
    ruled = _with_rule_verdict(pack_into_struct(pages, url=text_or_empty(url)), rules)
    described = _with_features(ruled, model.rates, col("rate"))
    learnt = when(col("block_chance") > 0.5, BLOCK).otherwise(ALLOW)
    judged = described.withColumn("block_chance", probability(model.trees)).withColumn(
        "verdict", coalesce("verdict", learnt)
    )
    return restored(judged, ["host", "path", "rule", "verdict", "block_chance"])


def lexical_features(url: Column, host: Column, path: Column) -> Column:
    """A struct of what the spelling of a URL tells."""
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    values = (
        length(url),
        length(host),
        regexp_count(host, lit(r"[^.]+")),
        regexp_count(host, lit("-")),
        regexp_count(path, lit("[^/]+")),
        regexp_count(url, lit("[0-9]")) / greatest(length(url), lit(1)),
        _entropy(url),
        regexp_count(query, lit("[^&;]+")),
        length(regexp_extract(path, r"\.([A-Za-z0-9]++)\z", 1)),
    )
    return struct(
        *[value.alias(name) for name, value in zip(_LEXICAL_FEATURES, values)]
    )


def _entropy(text: Column) -> Column:
    """Shannon's entropy of the characters, in bits, from the runs that they form when sorted."""
    ordered = array_join(sort_array(regexp_extract_all(text, lit("(?s)."), 0)), "")
    runs = regexp_extract_all(ordered, lit(r"(?s)(.)\1*+"), 0)
    weighted = aggregate(
        runs, lit(0.0), lambda total, run: total + length(run) * log2(length(run))
    )
    size = greatest(length(text), lit(1))
    return log2(size) - weighted / size


def _with_host_and_path(urls: DataFrame) -> DataFrame:
    return with_fields(
        urls,
        struct(extract_host("url").alias("host"), extract_path("url").alias("path")),
    )


def _with_rule_verdict(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    outcome = when(lit(False), lit(None).cast("struct<rule: string, verdict: string>"))
    for rule in sorted(rules, key=lambda rule: -len(rule.name)):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"the verdict of {rule.name} must be {ALLOW!r} or {BLOCK!r}"
            )
        on_host = (col("host") == rule.host) | col("host").endswith(f".{rule.host}")
        outcome = outcome.when(
            on_host & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
    return with_fields(_with_host_and_path(urls), outcome)


def _compute_block_rates(examples: DataFrame) -> DataFrame:
    """Per `feature` and `part`, the smoothed `rate` of blocked URLs, and that of each half."""

    def rate(among: Column) -> Column:
        return (count_if(among & col("blocked")) + 1) / (count_if(among) + 2)

    parts = [
        struct(lit(name).alias("feature"), expr(part).alias("part"))
        for name, part in _TARGET_ENCODED_FEATURES.items()
    ]
    groups = examples.select("half", "blocked", inline(array(*parts)))
    return groups.groupBy("feature", "part").agg(
        rate(lit(True)).alias("rate"),
        array(rate(col("half") == 0), rate(col("half") == 1)).alias("half_rates"),
    )


def _split_by_feature(statistics: DataFrame) -> dict[str, DataFrame]:
    """Measure each table apart. Top-level domains are few and hot, however many sites there are."""
    return {
        name: broadcast_if_small(
            statistics.filter(col("feature") == name).drop("feature")
        )
        for name in _TARGET_ENCODED_FEATURES
    }


def _with_features(
    urls: DataFrame, rates: Mapping[str, DataFrame], rate: Column
) -> DataFrame:
    for name, part in _TARGET_ENCODED_FEATURES.items():
        joined = urls.withColumn("part", expr(part)).join(rates[name], "part", "left")
        urls = joined.withColumn(name, coalesce(rate, lit(0.5))).drop(
            *rates[name].columns
        )
    return with_fields(urls, lexical_features(col("url"), col("host"), col("path")))

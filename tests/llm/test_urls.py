import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from platelake.llm.boosting import BoostingParams, fit_trees, probability
from platelake.llm.queries import URL_RULES
from platelake.llm.urls import (
    apply_rules,
    extract_host,
    judge_urls,
    lexical_features,
    extract_path,
    train_url_model,
)
from tests.comparison import assert_rows, rows
from tests.inspection import get_physical_plan
from tests.llm.texts import collect_sorted, table, with_clashing_columns

# Maps each URL to its expected (host, path, rule, verdict).
URL_RULE_CASES = {
    "http://A.Example.NET/en/1?x=/de/": (
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "ftp://net/": ("net", "/", "net/", "block"),
    "http://a.net": ("a.net", "", None, None),
    "http://a.net?/": ("a.net", "", None, None),
    "http://planet/": ("planet", "/", None, None),
    "http://badexample.com/de/": ("badexample.com", "/de/", None, None),
    "://É.org/fr/a\nb#c": ("É.org", "/fr/a\nb", "org/fr/", "allow"),
    "a/b?to=x://c.net/d://e": ("c.net", "/d://e", "net/", "block"),
    "example.net/en/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def pages(spark, labelled_urls):
    page_rows = [(page_id, *row) for page_id, row in enumerate(labelled_urls)]
    return table(spark, "page_id bigint, url string, label string", page_rows)


def made_up_url(seed):
    """Generate a synthetic (url, label) pair.

    Blocked URLs have either a blocked host or tracking parameters, but rarely both.
    """
    rng = random.Random(seed)
    site_id = rng.randrange(40)
    has_tracking = rng.random() < 0.25
    query = "&".join(
        f"p{n}={rng.getrandbits(20)}"
        for n in range(rng.randrange(2) + 3 * has_tracking)
    )
    url = f"https://www.site{site_id:02}.example/{'news/' * rng.randrange(4)}{seed}?{query}"
    return url, "block" if has_tracking or site_id % 5 == 0 else "allow"


def test_longest_matching_rule_takes_precedence(spark):
    actual = collect_sorted(
        apply_rules(pages(spark, [(url, None) for url in URL_RULE_CASES]), URL_RULES),
        "page_id",
    )
    assert {row["url"]: tuple(row.values())[3:] for row in actual} == URL_RULE_CASES


def test_lexical_features(spark):
    url = "https://a-b.c😀😀.org/x/12/y.html?q=1&r=2#s?t"
    features = lexical_features(col("url"), extract_host("url"), extract_path("url"))
    entropy = -sum(
        n / len(url) * math.log2(n / len(url)) for n in Counter(url).values()
    )
    expected = len(url), 11, 3, 1, 3, 4 / len(url), entropy, 2, 4
    assert tuple(
        pages(spark, [(url, None)]).select(features).first()[0]
    ) == pytest.approx(expected)


def test_model_generalizes_to_held_out_urls(spark):
    training_df = pages(
        spark, [*map(made_up_url, range(3_000)), (None, "block"), ("x", None)]
    )
    model = train_url_model(
        training_df,
        verdict="label",
        max_examples=1_600,
        boosting=BoostingParams(trees=4),
    )
    predictions_df = judge_urls(
        pages(spark, map(made_up_url, range(3_000, 4_000))), model
    )
    assert predictions_df.filter("verdict = label").count() >= 980


def test_blocked_path_prefix_does_not_block_entire_host(spark):
    def make_site_pages(page_numbers):
        labels_by_prefix = {"ads": "block", "doc": "allow"}
        labelled_urls = [
            (f"https://adsdoc.example/{prefix}/{page_number}", label)
            for page_number in page_numbers
            for prefix, label in labels_by_prefix.items()
        ]
        return pages(spark, labelled_urls)

    model = train_url_model(
        make_site_pages(range(200)),
        verdict="label",
        boosting=BoostingParams(trees=1, depth=1),
    )
    assert (
        judge_urls(make_site_pages(range(200, 300)), model)
        .filter("verdict != label")
        .isEmpty()
    )


def test_avoids_shuffle_by_tld_when_sites_exceed_broadcast_limit(spark, monkeypatch):
    labelled_df = pages(spark, map(made_up_url, range(400)))

    def train_and_predict():
        model = train_url_model(
            labelled_df, verdict="label", boosting=BoostingParams(trees=1, depth=2)
        )
        return judge_urls(labelled_df, model).select(
            "page_id", "verdict", F.round("block_chance", 9)
        )

    expected = rows(train_and_predict())
    monkeypatch.setattr("platelake.operators.joins.MAX_BROADCAST_BYTES", 500)
    shuffled_df = train_and_predict()
    joins = re.findall(r"\d+\) (\w+Join)", get_physical_plan(shuffled_df))
    assert joins == [
        "BroadcastHashJoin",
        "SortMergeJoin",
        "SortMergeJoin",
        "BroadcastHashJoin",
    ]
    assert_rows(shuffled_df, expected)


def test_boosted_ensemble_outperforms_single_tree(spark):
    grid = spark.range(4_096).selectExpr(
        "id % 16 AS a", "id DIV 16 % 16 AS b", "id DIV 256 AS noise"
    )
    examples = grid.withColumn("label", expr("a + b > 15"))
    trees = fit_trees(
        examples,
        grid.columns,
        "label",
        BoostingParams(trees=8, depth=1, learning_rate=1),
    )
    single_tree_correct, ensemble_correct = (
        examples.filter((probability(model) > 0.5) == col("label"))
        for model in (trees[:1], trees)
    )
    assert (
        single_tree_correct.count() < 0.8 * 4_096
        and ensemble_correct.count() > 0.9 * 4_096
    )
    assert {feature for tree in trees for feature, _ in tree.splits.values()} == {
        "a",
        "b",
    }


def test_handles_edge_case_rows_with_empty_training_set(spark):
    model = train_url_model(pages(spark, []), verdict="label")
    urls = [*URL_RULE_CASES, *URL_RULE_CASES, "http://long.example/" + "a." * 200_000]
    edge_case_df = with_clashing_columns(
        pages(spark, [(url, None) for url in urls]), "host length suffix rate"
    )
    actual = collect_sorted(judge_urls(edge_case_df, model, URL_RULES), "page_id")
    assert [row["verdict"] for row in actual] == [
        URL_RULE_CASES.get(url, [None])[-1] or "allow" for url in urls
    ]
    assert {(row["length"], row["suffix"], row["rate"]) for row in actual} == {
        ("mine",) * 3
    }
    assert judge_urls(pages(spark, []), model).isEmpty()

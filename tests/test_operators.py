"""Tests comparing the generic operators with brute-force results on skewed inputs."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import assert_tables_equal, rows
from tillhouse.operators import near_match
from tillhouse.operators.components import connected_components
from tillhouse.operators.keys import classify_changes, upsert, upsert_in_one_pass
from tillhouse.operators.ordering import with_running_values
from tillhouse.operators.quality import (
    Rule,
    accepted_values,
    check_rules,
    not_null,
    unique,
    unique_key,
)
from tillhouse.operators.skew import as_of_join, lookup_join, salt_hot_keys

CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


@pytest.fixture
def skewed(spark, settings):
    """Return 12,000 rows, of which a third have key 0 and a sixth have a null key."""
    settings(CLUSTER_LIKE_CONF)
    return spark.range(12_000).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id % 50 END AS key",
        "nullif(pmod(hash(id), 20), 19) AS time",
    )


@pytest.mark.parametrize("merge", [upsert, upsert_in_one_pass])
def test_upsert_replaces_whole_rows_and_matches_null_keys(spark, merge):
    stored = make_df(spark, key=[None, 1, 2], value=["old", "old", "old"])
    updates = make_df(spark, key=[None, 2, 3], value=["new", None, "new"])
    assert rows(merge(stored, updates, "key")) == [
        (None, "new"),
        (1, "old"),
        (2, None),
        (3, "new"),
    ]


def test_classify_changes_is_null_safe(spark):
    old = make_df(spark, key=[1, 2, 3], value=[None, None, 5])
    new = make_df(spark, key=[1, 2, 4], value=[None, 6, None])
    assert rows(classify_changes(old, new, "key", ["value"])) == [
        (1, "unchanged", None, None),
        (2, "changed", None, 6),
        (3, "absent", 5, None),
        (4, "new", None, None),
    ]


def test_salting_splits_hot_keys_without_replicating_other_keys(spark, skewed):
    salted, replicated = salt_hot_keys(skewed, spark.range(50).toDF("key"), "key", "id")
    assert max(Counter(rows(salted, "key", "_salt")).values()) < 1300
    assert replicated.where("key != 0").count() == 49


def test_lookup_join_matches_left_join(spark, skewed):
    lookup = spark.range(0, 50, 2).selectExpr("id AS key", "string(id) AS name")
    assert_tables_equal(
        lookup_join(skewed, lookup, "key", "id"), skewed.join(lookup, "key", "left")
    )


def test_as_of_join_selects_latest_effective_version(spark, skewed):
    version_keys = [(key, start) for key in range(0, 50, 2) for start in (3, 10, 11)]
    labels = {
        (key, start): None if start == 10 else f"{key}@{start}"
        for key, start in version_keys
    }
    keys, start_times = zip(*version_keys)
    versions = make_df(
        spark, key=keys, valid_from=start_times, label=list(labels.values())
    )
    joined = rows(
        as_of_join(skewed, versions, "key", "time", ["label"], spread_by="id")
    )

    assert len(joined) == 12_000
    for _, key, time, label in joined:
        candidates = [
            (k, start) for k, start in version_keys if k == key and start <= (time or 0)
        ]
        assert label == (labels[max(candidates)] if candidates else None)


@pytest.mark.parametrize("key", [["key"], []])
def test_running_values_match_window_functions(skewed, key):
    df_with_ties = skewed.drop("id") if key else skewed.select("time")
    order_by = [F.asc_nulls_last("time")]
    amount = F.coalesce("time", F.lit(2))
    window = Window.partitionBy(*key).orderBy(*order_by)
    expected = df_with_ties.select(
        "*",
        F.row_number().over(window).alias("number"),
        F.sum(amount)
        .over(window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("sum"),
        F.lag("time").over(window).alias("before"),
    )
    totals = {"number": F.lit(1), "sum": amount}
    assert_tables_equal(
        with_running_values(df_with_ties, key, order_by, totals, {"before": "time"}),
        expected,
    )


def test_connected_components_of_long_chain_star_and_ring(spark):
    nodes = random.Random(5).sample(range(10_000), 1700)
    chain = nodes[:200]
    star = nodes[200:1690]
    ring = nodes[1690:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star)]
    edges += [*zip(ring, ring[1:] + ring[:1])] * 2
    src, dst = zip(*edges)

    members = {}
    for node, component in rows(connected_components(make_df(spark, a=src, b=dst))):
        members.setdefault(component, []).append(node)
    assert sorted(members.values()) == sorted(map(sorted, (chain, star, ring)))


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def test_similar_pairs_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_match, "HOLDERS_PER_TILE", 7)
    rng = random.Random(3)
    texts = ["".join(rng.choices("abé😀", k=rng.randrange(6))) for _ in range(150)]
    texts += (
        ["aab"] * 60 + ["ab"] * 20 + ["x" * 300 + suffix for suffix in ("", "y", "zz")]
    )
    all_pairs = combinations(enumerate(texts), 2)
    distances = ((i, j, edit_distance(a, b)) for (i, a), (j, b) in all_pairs)
    matches = near_match.find_similar_id_pairs(
        make_df(spark, id=range(len(texts)), text=texts)
    )
    assert rows(matches) == [pair for pair in distances if pair[2] <= 1]


def test_single_edit_matching_handles_long_repeated_character_strings(spark, settings):
    settings(CLUSTER_LIKE_CONF)
    text = "a" * 10_000
    matches = near_match.find_single_edit_pairs(
        make_df(spark, text=[text, f"{text}a", f"b{text}b"])
    )
    assert rows(matches) == [(text, f"{text}a")]


def test_unique_key_reports_key_and_hash_failures_separately(spark):
    df = make_df(
        spark, key=["a", "a", "b", None, None], digest=["A", "A", "B", "none", "none"]
    )
    results = check_rules(lambda name: df, unique_key("table", "digest", "key"))
    assert rows(results, "column_name", "failures") == [("digest", 2), ("key", 1)]


def test_rules_count_null_rows_and_distinct_invalid_values(spark):
    df = make_df(spark, code=["a", "a", "a", "B", "B", "c", "", None, None])
    tables = {"full": df, "empty": df.limit(0)}
    rules = []
    for name in tables:
        rules += not_null(name, "code") + unique(name, "code")
        rules += accepted_values(name, "code", ["a"])
    assert rows(
        check_rules(tables.get, rules), "relation", "check_name", "failures", "status"
    ) == [
        ("empty", "accepted_values", 0, "pass"),
        ("empty", "not_null", 0, "pass"),
        ("empty", "unique", 0, "pass"),
        ("full", "accepted_values", 3, "fail"),
        ("full", "not_null", 2, "fail"),
        ("full", "unique", 2, "fail"),
    ]


def test_rule_rejects_unknown_check():
    with pytest.raises(ValueError, match="positive"):
        Rule("orders", "amount", "positive")

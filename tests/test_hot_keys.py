"""Tests that skew-handling operators match their naive equivalents and split large groups."""

import random
from decimal import Decimal
from itertools import accumulate, combinations, groupby

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from reeltally.operators import components, keyed
from reeltally.operators.keyed import join_salted
from reeltally.operators.ordered import (
    build_change_history,
    forward_fill,
    running_totals,
    top_per_group,
)
from reeltally.operators.similarity import find_similar_texts
from tests.support import (
    assert_same_rows,
    index_by_key,
    column,
    make_dataframe,
    collect_rows,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where half the rows have key 1 and a quarter have a null key."""
    key_expr = "CASE WHEN id < 3000 THEN 1 WHEN id >= 4500 THEN id END AS key"
    return spark.range(6000).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, lopsided, how):
    lookup_df = make_dataframe(
        spark, "key bigint, name string", [(1, "a"), (1, "b"), (5000, "c"), (None, "d")]
    )
    salted_df = join_salted(
        lopsided, lookup_df, ["key"], ["id"], how, rows_per_slice=50
    )
    assert_same_rows(salted_df, lopsided.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_and_null_keys_across_partitions(spark, lopsided):
    lookup_df = spark.range(6000).selectExpr("id AS key", "id AS value")
    joined_df = join_salted(lopsided, lookup_df, ["key"], ["id"], rows_per_slice=50)
    partition_ids = column(joined_df.select(spark_partition_id().alias("task")), "task")
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 4


def test_all_hot_keys_are_split_and_slice_count_is_bounded(spark, monkeypatch):
    counts_df = spark.range(3000).selectExpr(
        "id AS key", "if(id < 1000, 120, 50) AS row_count"
    )
    assert (
        column(keyed.find_hot_keys(counts_df, ["key"], rows_per_slice=50), "_slices")
        == [3] * 1000
    )
    monkeypatch.setattr(keyed, "SLICES_PER_TABLE", 2200)
    assert (
        column(keyed.find_hot_keys(counts_df, ["key"], rows_per_slice=1), "_slices")
        == [2] * 1000
    )


def test_forward_fill_propagates_across_all_null_slices(spark):
    df = spark.range(1000).selectExpr(
        "id", "if(id IN (5, 20, 900), -id, NULL) AS value"
    )
    filled = index_by_key(
        forward_fill(df, ["id"], {"known": col("value")}), "id", "known"
    )
    assert [filled[n] for n in range(1000)] == [None] * 5 + [-5] * 15 + [-20] * 880 + [
        -900
    ] * 100


@pytest.mark.parametrize(("words", "at_most"), [(keyed.BLOOM_WORDS, 1010), (4, 10_000)])
def test_bloom_filter_split_preserves_all_rows_even_when_saturated(
    spark, monkeypatch, words, at_most
):
    monkeypatch.setattr(keyed, "BLOOM_WORDS", words)
    splits = keyed.split_by_keys(spark.range(10_000), spark.range(0, 10_000, 10), "id")
    candidate_ids, unmatched_ids = (column(df, "id") for df in splits)
    assert sorted(candidate_ids + unmatched_ids) == list(range(10_000))
    assert set(range(0, 10_000, 10)) <= set(candidate_ids)
    assert len(candidate_ids) <= at_most


@pytest.mark.parametrize("group", [[], ["part"]])
def test_running_totals_accumulate_across_slices(spark, group):
    rng = random.Random(1)
    group_keys = "aaaabcd" if group else "a"
    unit = Decimal("1e-9")
    rows = [
        (rng.choice(group_keys), n, rng.randint(-999, 999) * unit) for n in range(400)
    ]
    totals = {"place": lit(1), "so_far": col("amount")}
    input_df = make_dataframe(spark, "part string, n int, amount decimal(38,9)", rows)
    result_df = running_totals(input_df, [desc("n")], totals, group)

    expected = []
    for _, group_rows in groupby(sorted(rows, reverse=True), key=lambda row: row[0]):
        group_rows = list(group_rows)
        sums = accumulate(row[2] for row in group_rows)
        expected += [
            (*row, *row_totals)
            for row, row_totals in zip(group_rows, enumerate(sums, 1), strict=True)
        ]
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def test_top_per_group_is_consistent_for_large_and_small_limits(spark):
    df = spark.range(3000).selectExpr("id % 2 AS part", "id")
    top_1200_df, top_5_df = (
        top_per_group(df, ["part"], [desc("id")], n, "place") for n in (1200, 5)
    )
    assert top_1200_df.count() == 2400
    assert_same_rows(top_1200_df.filter("place <= 5"), top_5_df)


def test_change_history_versions_span_slices(spark):
    rng = random.Random(2)
    rows = [("steady", time, "same") for time in range(150)] + [("steady", 150, None)]
    rows += [
        ("restless", time, rng.choice(["a", "a", "b", None])) for time in range(150)
    ]
    rows += [(f"brief{n}", 0, None) for n in range(9)]
    input_df = make_dataframe(spark, "key string, time int, value string", rows)

    expected = []
    for key, group_rows in groupby(rows, key=lambda row: row[0]):
        start_rows = [
            next(version_rows)
            for _, version_rows in groupby(group_rows, key=lambda row: row[2])
        ]
        end_times = [row[1] for row in start_rows[1:]] + [None]
        for version, ((_, time, value), end) in enumerate(
            zip(start_rows, end_times, strict=True), 1
        ):
            expected.append((key, version, time, end, value))
    actual = build_change_history(input_df, ["key"], ["time"], ["value"]).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_connected_components_handles_long_chains_and_large_stars(spark, monkeypatch):
    monkeypatch.setattr(components, "ROWS_PER_SLICE", 20)
    chain = [(n, n + 1) for n in range(-40, 40)]
    star = [(999, n) for n in range(100, 150)]
    pair_and_self_loop = [(500, 501), (501, 500), (7000, 7000)]
    edges_df = make_dataframe(
        spark, "a bigint, b bigint", chain + star + pair_and_self_loop
    )

    labels = index_by_key(
        components.connected_components(edges_df), "node", "component"
    )

    groups = {
        frozenset(n for n in labels if labels[n] == label) for label in labels.values()
    }
    assert groups == set(
        map(frozenset, [range(-40, 41), [999, *range(100, 150)], [500, 501]])
    )


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_similarity_join_matches_brute_force_jaccard(spark, threshold):
    rng = random.Random(3)
    texts = {"aaa", "aaaa", "ab", "🎬🎬a🎬", "🎬🎬a🎬🎬"}
    for _ in range(60):
        text = "".join(rng.choices("abcd", k=rng.randint(3, 40)))
        for _ in range(5):
            edit_index = rng.randrange(len(text))
            texts.add(
                text[:edit_index] + rng.choice(["", "e", "ab"]) + text[edit_index + 1 :]
            )
    trigrams = {text: {text[i : i + 3] for i in range(len(text) - 2)} for text in texts}
    scores = {
        frozenset((a, b)): len(trigrams[a] & trigrams[b])
        / len(trigrams[a] | trigrams[b])
        for a, b in combinations(texts, 2)
        if trigrams[a] & trigrams[b]
    }
    expected = {pair: score for pair, score in scores.items() if score >= threshold}

    actual = collect_rows(
        find_similar_texts(make_dataframe(spark, "text string", zip(texts)), threshold)
    )

    assert threshold in expected.values()
    assert len(actual) == len(expected)
    assert {
        frozenset((r["text_a"], r["text_b"])): r["similarity"] for r in actual
    } == expected

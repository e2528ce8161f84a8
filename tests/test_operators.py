"""Test the generic operators against brute-force implementations on skewed data."""

import itertools
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from orderlake.operators import ordered, skew
from orderlake.operators.components import connected_components, link_by_shared_key
from orderlake.operators.ranges import CutPoints
from orderlake.operators.temporal import as_of_join, build_max_timeline
from tests.building import frame, settings
from tests.comparing import assert_rows, get_physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")

MULTI_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.enabled": "false",
}


def compute_max_partition_share(df) -> float:
    sizes = Counter(row[0] for row in df.select(F.spark_partition_id(), "*").collect())
    return max(sizes.values()) / sizes.total()


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where half of the keys are "hot" and a quarter are null."""
    key = F.when(F.col("id") % 2 == 0, "hot").when(
        F.col("id") % 4 == 1, F.col("id").cast("string")
    )
    return spark.range(2000, numPartitions=2).select(key.alias("key"), "id")


def test_find_hot_keys_returns_only_frequent_keys_including_null(lopsided):
    hot_keys = skew.find_hot_keys(lopsided, ["key"])
    assert_rows(
        lopsided.filter(hot_keys.holds_row).groupBy("key").count(),
        [("hot", 1000), (None, 500)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_balances_partitions(spark, lopsided, how):
    lookup_df = frame(
        spark, "key string, label int", [("hot", 1), ("hot", 2), ("5", 3), (None, 4)]
    )
    with settings(spark, MULTI_PARTITION_CONF):
        joined_df = skew.salted_join(lopsided, lookup_df, ["key"], how)
        assert_rows(joined_df, lopsided.join(lookup_df, "key", how).collect())
        assert compute_max_partition_share(joined_df) < 0.12


def test_broadcast_join_skips_salting_and_hot_key_detection(spark, lopsided):
    lookup_df = frame(spark, "key string, label int", [("hot", 1), ("5", 3)])
    fail_on_read_df = lopsided.filter(F.assert_true(F.col("id") < 0).isNull())
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        plan = get_physical_plan(skew.salted_join(fail_on_read_df, lookup_df, ["key"]))
        assert "BroadcastHashJoin" in plan and "_salt" not in plan
        assert skew.salted_join(lopsided, lookup_df, ["key"]).count() == 1001
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10"}):
        assert "_salt" in get_physical_plan(
            skew.salted_join(lopsided, lookup_df, ["key"])
        )


def test_salt_count_scales_with_key_frequency(spark, lopsided):
    num_salts = skew.find_hot_keys(lopsided, ["key"]).salts(spark)
    salts_per_key = lopsided.filter("id < 6").select("key", num_salts).distinct()
    assert_rows(salts_per_key, [("hot", 512), (None, 256), ("1", 1), ("5", 1)])


@pytest.mark.parametrize("count", [0, 7, 400])
def test_key_range_filter_keeps_all_matching_rows(spark, count):
    edge_case_keys = [
        "",
        "'",
        "\\",
        "\uffff",
        "\U0001f600",
        "x" * 40 + "1",
        "x" * 40 + "2",
    ]
    keys = [*edge_case_keys, *map(str, range(900))]
    rows = [(key, (-1) ** n * n**6) for n, key in enumerate(keys)] + [(None, None)]
    df = frame(spark, "text string, number long", rows)
    keys_df = frame(spark, df.schema, rows[:count] + rows[-1:])
    for key in df.columns:
        assert_rows(
            skew.KeySet(keys_df, key).keep(df).select(*df.columns), rows[:count]
        )


def test_salted_join_rejects_full_outer_join(lopsided):
    with pytest.raises(ValueError, match="full join"):
        skew.salted_join(lopsided, lopsided, ["key"], "full")


def test_key_set_is_broadcast_only_below_size_threshold(spark, lopsided, monkeypatch):
    keys_df = frame(spark, "key string", [("5",), ("9",)])
    assert "Broadcast" in get_physical_plan(skew.KeySet(keys_df, "key").keep(lopsided))
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 10)
    filtered_df = skew.KeySet(keys_df, "key").keep(lopsided)
    assert "Broadcast" not in get_physical_plan(filtered_df)
    assert_rows(filtered_df, [("5", 5), ("9", 9)])


@pytest.mark.parametrize("keys", [["key"], []])
def test_window_measures_match_brute_force_and_balance_partitions(
    spark, lopsided, keys
):
    groups: dict = {}
    for key, row_id in sorted(lopsided.collect(), key=lambda row: row.id):
        groups.setdefault(key if keys else None, []).append(row_id)
    expected = []
    for row_ids in groups.values():
        for index, row_id in enumerate(row_ids):
            marked_ids = [prev_id for prev_id in row_ids[:index] if prev_id % 97 == 0]
            next_id = row_ids[index + 1] if index + 1 < len(row_ids) else None
            totals = sum(row_ids[: index + 1]), sum(row_ids)
            expected.append(
                (row_id, index + 1, *totals, max(marked_ids, default=None), next_id)
            )
    with settings(spark, MULTI_PARTITION_CONF):
        windowed_df = ordered.with_window_measures(
            lopsided,
            keys,
            ["id"],
            position=ordered.row_number(),
            so_far=ordered.running_sum("id"),
            total=ordered.group_sum("id"),
            mark=ordered.previous_non_null(F.when(F.col("id") % 97 == 0, F.col("id"))),
            following=ordered.next_value("id"),
        )
        assert_rows(windowed_df.drop("key"), expected)
        assert compute_max_partition_share(windowed_df) < 0.12


def test_cut_points_count_ties_and_sort_nulls_first(spark):
    values_df = frame(spark, "value string", [("b",), (None,), ("a",), ("b",), ("c",)])
    (cut_points,) = CutPoints.sample(values_df, [F.struct("value")], rows=5, wanted=5)
    bucketed_df = cut_points.with_range(
        values_df.distinct(), F.struct("value"), "below"
    )
    assert_rows(bucketed_df, [(None, 0), ("a", 1), ("b", 2), ("c", 4)])


def test_tied_values_span_all_ranks_between_adjacent_values(spark):
    values_df = frame(spark, "value string", [("b",), (None,), ("a",), ("b",), ("c",)])
    (cut_points,) = CutPoints.sample(values_df, [F.struct("value")], rows=5, wanted=5)
    expected = {
        None: [0, 1],
        "a": [1, 2],
        "ab": [2],
        "b": [2, 3, 4],
        "c": [4, 5],
        "d": [5],
    }
    df = frame(
        spark, "value string, tie long", list(itertools.product(expected, range(-3, 3)))
    )
    ranked_df = (
        cut_points.with_rank(df, F.col("value"), F.col("tie"), "rank")
        .drop("tie")
        .distinct()
    )
    assert_rows(
        ranked_df,
        [(value, rank) for value, ranks in expected.items() for rank in ranks],
    )


def test_connected_components_handles_shuffled_chain_and_star_graphs(spark):
    chain = Random(1).sample(range(100), 100)
    memberships = [
        (key, node)
        for key, pair in enumerate(itertools.pairwise(chain))
        for node in pair
    ]
    memberships += [(-1, node) for node in range(100, 300)]
    edges = link_by_shared_key(frame(spark, "key int, id bigint", memberships))
    assert edges.count() == 99 + 199
    expected = [(node, 0, 100) for node in chain] + [
        (node, 100, 200) for node in range(100, 300)
    ]
    assert_rows(
        connected_components(spark.range(301), edges), [*expected, (300, 300, 1)]
    )


def test_connected_components_converges_on_long_chain(spark):
    nodes = spark.range(30_000)
    edges = nodes.filter("id > 0").selectExpr("id AS src", "id - 1 AS dst")
    components = connected_components(nodes, edges).groupBy("component", "size").count()
    assert_rows(components, [(0, 30_000, 30_000)])


def test_max_timeline_returns_max_value_of_active_intervals(spark):
    rng = Random(2)
    intervals = [("hot", None, 3, 7), ("hot", 55, None, 0), ("always", None, None, 1)]
    for _ in range(80):
        start = rng.randrange(50)
        key = rng.choice(["hot", "hot", "hot", "a", "b"])
        intervals.append(
            (key, start, start + rng.choice([0, 1, 2, 9]), rng.randrange(1000))
        )
    fact_rows = list(
        itertools.product(["hot", "a", "b", "always", "other", None], range(-1, 62))
    )

    def get_max_as_of(key, as_of):
        started = [
            row
            for row in intervals
            if row[0] == key and (row[1] is None or row[1] <= as_of)
        ]
        return max(
            (value for *_, end, value in started if end is None or as_of < end),
            default=None,
        )

    intervals_df = frame(
        spark, "key string, valid_from int, valid_to int, value int", intervals
    )
    facts_df = frame(spark, "key string, at int", fact_rows)
    joined_df = as_of_join(
        facts_df, build_max_timeline(intervals_df, "key"), "key", "at", "greatest"
    )
    assert_rows(joined_df, [(*row, get_max_as_of(*row)) for row in fact_rows])

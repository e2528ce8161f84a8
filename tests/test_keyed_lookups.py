"""Test that keyed tables avoid a full shuffle, even when the key set is too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from orderlake.operators import skew
from orderlake.sources.keyed_table import KeyedTable
from tests.building import frame, settings
from tests.comparing import assert_rows
from tests.measuring import measure_shuffle

ROW_COUNT = 150_000
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory) -> KeyedTable:
    """Build a ~20 MB table with a null key, keys below 50 deleted and values 50-99 negated."""
    padding = F.array(*(F.xxhash64("id", F.lit(n)) for n in range(16))).alias("ballast")
    key = F.nullif("id", F.lit(0)).alias("key")
    df = spark.range(ROW_COUNT).select(key, F.col("id").alias("value"), padding)
    keyed_table = KeyedTable(
        spark, str(tmp_path_factory.mktemp("keyed")), df.schema, "key"
    )
    keyed_table.create(df)
    keyed_table.upsert(1, df.filter("key < 100").withColumn("value", -F.col("value")))
    keyed_table.replace_keys(2, df.filter("value < 50"), df.limit(0))
    return keyed_table


def test_large_key_set_lookup_shuffles_only_candidate_rows(spark, table, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 10)
    keys_df = frame(spark, "key int", [(7,), (70,), (700,), (700,), (-1,), (None,)])

    def look_up() -> None:
        matched_df = table.read(only=skew.KeySet(keys_df, "key"))
        assert_rows(matched_df.select("key", "value"), [(70, -70), (700, 700)])

    with settings(spark, NO_BROADCAST_CONF):
        assert measure_shuffle(spark, look_up).rows < ROW_COUNT / 50


def test_read_shuffles_only_potentially_replaced_rows(spark, table):
    def read() -> None:
        values = table.read().select("value").toArrow()[0].to_pylist()
        assert sorted(values) == [*range(-99, -49), 0, *range(100, ROW_COUNT)]

    with settings(spark, NO_BROADCAST_CONF):
        assert measure_shuffle(spark, read).rows < ROW_COUNT / 50

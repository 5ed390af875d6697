"""Tests that skew handling distributes hot keys across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quadpulse.operators import skew
from quadpulse.operators.ranking import with_places
from tests.helpers import assert_rows


@pytest.fixture
def rows(spark):
    """Return skewed rows: a third share one key and time, and another third have a null key."""
    return spark.range(6000).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN cast(id % 100 AS string) END AS key",
        "if(id % 3 = 0, 5, pmod(hash(id), 50)) AS time",
        "if(id % 1300 < 3, hash(id), NULL) AS rare",
    )


@pytest.fixture
def small_partitions(spark):
    """Return a session that simulates large inputs with tiny AQE thresholds and no auto-broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "2k"
    )
    return session


@pytest.mark.usefixtures("tiny_pieces")
@pytest.mark.parametrize("keys", [["key"], []])
def test_measures_on_split_groups_match_native_window_functions(rows, keys):
    value = F.hash("id")
    actual = skew.split_hot_groups(rows, keys, ["time", "id"]).measure(
        before=skew.previous(F.col("rare")),
        after=skew.lead_value(value),
        highest=skew.running_max(value),
        position=skew.position(),
        size=skew.group_size(),
    )
    window = Window.partitionBy(*keys).orderBy("time", "id")
    expected = rows.select(
        "*",
        F.last("rare", True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lead(value).over(window),
        F.max(value).over(window),
        F.row_number().over(window),
        F.count("*").over(Window.partitionBy(*keys)),
    )
    assert_rows(actual.rows, map(tuple, expected.collect()))


@pytest.mark.usefixtures("tiny_pieces")
def test_only_hot_groups_are_split(rows):
    split_df = skew.split_hot_groups(rows, ["key"], ["time", "id"]).pieces
    sizes = split_df.groupBy("key", "_piece").count().collect()
    assert max(row["count"] for row in sizes) < 1000
    assert {row["key"] for row in sizes if row["_piece"] is not None} == {"hot", None}


def test_staged_sample_detects_hot_group(spark):
    df = spark.range(500_000).selectExpr(
        "id", "if(id % 5 = 0, -1, nullif(id % 1000, 1)) AS key"
    )
    ungrouped_df, sample = skew.stage_ungrouped_and_sample(df, F.isnull("key"))
    assert ungrouped_df.count() == 500
    assert sample.size == sample.rows.count() < 500
    split_df = skew.split_hot_groups(df.dropna(), ["key"], ["id"], sample).pieces
    sizes = split_df.groupBy("key", "_piece").count().collect()
    assert max(row["count"] for row in sizes) < 30_000
    assert {row["key"] for row in sizes if row["_piece"] is not None} == {-1}


@pytest.mark.usefixtures("tiny_pieces")
def test_thousands_of_splits_produce_exact_results(spark):
    """Many shuffle partitions deepen the boundary search, which must not overload the optimizer."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "4000")
    groups = skew.split_hot_groups(session.range(60_000), [], ["id"])
    session.conf.set("spark.sql.shuffle.partitions", "8")
    assert groups.pieces.select("_piece").distinct().count() > 10_000
    assert (
        groups.measure(position=skew.position())
        .rows.where("position <> id + 1")
        .isEmpty()
    )


def test_join_totals_allows_aqe_skew_join(small_partitions):
    df = small_partitions.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 4 > 0, 0, id % 1000) AS key", "xxhash64(id) AS value"
    )
    joined_df = skew.join_totals(df, df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_ranks_are_consecutive_across_partitions(small_partitions):
    df = small_partitions.range(9000).selectExpr(
        "id", "id % 7 = 0 AS board", "id % 5 AS score"
    )
    order = [F.desc("score"), "id"]
    actual = with_places(df, order, group="board")
    expected = df.select(
        "*", F.row_number().over(Window.partitionBy("board").orderBy(order))
    )
    assert actual.rdd.getNumPartitions() > 2
    assert_rows(actual, map(tuple, expected.collect()))

"""Distributed ranks, consecutive ids and checked broadcasts against plain
window functions on small rows built here, including a hot group, ties that
cross range partitions, NULL values and a NULL group."""

from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerloom.operators.dimensions import broadcast_if_small, fits_broadcast
from ledgerloom.operators.ordering import consecutive_ids, descending_rank, running_sum


def _rows():
    rows = []
    # A hot group holding a third of all rows, with many tied values.
    for i in range(300):
        rows.append((i, "hot", Decimal(i % 37)))
    for i in range(300, 900):
        rows.append((i, f"g{i % 25}", Decimal((i * 7) % 53)))
    rows += [
        (900, "hot", None),
        (901, "hot", None),
        (902, None, Decimal(5)),
        (903, None, Decimal(5)),
        (904, None, None),
        (905, "lonely", Decimal("1.50")),
    ]
    return rows


@pytest.fixture(scope="module")
def values(spark):
    return spark.createDataFrame(_rows(), "id bigint, grp string, v decimal(15,2)")


def _as_dict(df, rank_col):
    return {r["id"]: r[rank_col] for r in df.select("id", rank_col).collect()}


def test_rank_within_groups_matches_window(values):
    got = descending_rank(values, "v", "r", within="grp")
    want = values.withColumn(
        "r", F.rank().over(Window.partitionBy("grp").orderBy(F.col("v").desc_nulls_first()))
    )
    assert got.count() == values.count()
    assert _as_dict(got, "r") == _as_dict(want, "r")


def test_global_rank_matches_window(values):
    got = descending_rank(values, "v", "r")
    want = values.withColumn("r", F.rank().over(Window.orderBy(F.col("v").desc_nulls_first())))
    assert _as_dict(got, "r") == _as_dict(want, "r")


def test_consecutive_ids_match_row_number(values):
    got = consecutive_ids(values, ["id"], "n", start_after=10)
    want = values.withColumn("n", F.row_number().over(Window.orderBy("id")) + 10)
    assert _as_dict(got, "n") == _as_dict(want, "n")


def test_broadcast_only_below_the_bound(spark, values):
    assert fits_broadcast(values, max_rows=len(_rows()))
    assert not fits_broadcast(values, max_rows=len(_rows()) - 1)
    small = spark.range(3).withColumnRenamed("id", "k")
    big = spark.range(50).withColumnRenamed("id", "k")
    joined = spark.range(100).withColumnRenamed("id", "k")
    hinted = joined.join(broadcast_if_small(small, max_rows=5), "k")
    plain = joined.join(broadcast_if_small(big, max_rows=5), "k")
    assert "ResolvedHint" in hinted._jdf.queryExecution().analyzed().toString()
    assert "ResolvedHint" not in plain._jdf.queryExecution().analyzed().toString()
    assert hinted.count() == 3 and plain.count() == 50


def test_running_sum_matches_window(spark, values):
    # NULL values early in the hot group keep its sum NULL until the first value.
    extra = spark.createDataFrame(
        [(-2, "hot", None), (-1, "hot", None), (906, "solo", None)], "id bigint, grp string, v decimal(15,2)"
    )
    rows = values.unionByName(extra)
    got = running_sum(rows, "v", "s", ["grp"], [F.col("id").asc()])
    window = Window.partitionBy("grp").orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = rows.withColumn("s", F.sum("v").over(window))
    assert got.count() == rows.count()
    assert _as_dict(got, "s") == _as_dict(want, "s")

"""Written layouts, exports and approximate counts."""

import glob
import os

import duckdb
import pyarrow.parquet as pq

from ledgerloom.operators.versions import apply_changes, diff_versions
from ledgerloom.plans import exports
from ledgerloom.plans import finance_reports as fr
from ledgerloom.plans import sales_reports as sr
from ledgerloom.plans import shop_jobs as sj
from tests.oracle import assert_same, duckdb_rows


def _file_ranges(folder, column):
    ranges = []
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        table = pq.read_table(path, columns=[column]).column(column).to_pylist()
        values = [v for v in table if v is not None]
        if values:
            ranges.append((min(values), max(values), values == sorted(values)))
    return ranges


def test_products_by_name_layout(spark, sf001, tmp_path):
    out = str(tmp_path / "run")
    written = sj.cluster_products_by_name(spark, sf001, out=out, files=6)
    assert_same(written, sf001, sj.CLUSTER_PRODUCTS_BY_NAME_SQL)
    ranges = _file_ranges(os.path.join(out, "products"), "product_name")
    assert len(ranges) > 1
    assert all(sorted_ for _, _, sorted_ in ranges)
    for (_, hi, _), (lo, _, _) in zip(ranges, ranges[1:]):
        assert hi < lo
    footer = pq.ParquetFile(glob.glob(os.path.join(out, "products", "*.parquet"))[0]).metadata
    stats = footer.row_group(0).column(1).statistics
    assert stats is not None and stats.has_min_max


def test_statement_run_matches_sql_and_is_laid_out_by_account(spark, sf001, tmp_path):
    out = str(tmp_path / "run")
    written = fr.monthly_statement_run(spark, sf001, out=out)
    assert_same(written, sf001, fr.MONTHLY_STATEMENT_RUN_SQL)
    ranges = _file_ranges(os.path.join(out, "statements"), "account_id")
    for (_, hi, _), (lo, _, _) in zip(ranges, ranges[1:]):
        assert hi <= lo


def test_snapshot_counts_and_round_trip(spark, odd, tmp_path):
    target = str(tmp_path / "exports")
    manifest = exports.export_snapshot(spark, odd, target)
    assert_same(manifest, odd, exports.EXPORT_SNAPSHOT_SQL)
    export_id, current = exports.current_export(spark, target)
    assert current.count() == 4
    for table in ("accounts", "bank_transactions"):
        copy = spark.read.parquet(f"{target}/{export_id}/{table}")
        assert_same(copy, odd, f"SELECT * FROM {table}")
    second = exports.export_snapshot(spark, odd, target)
    assert second.count() == 4
    newer, _ = exports.current_export(spark, target)
    assert newer > export_id


def test_diff_and_apply_round_trip(spark):
    before = spark.createDataFrame(
        [(1, "a", 1.0), (2, "b", None), (3, "c", 3.0), (4, None, 4.0)], "k bigint, s string, v double"
    )
    after = spark.createDataFrame(
        [(1, "a", 1.0), (2, "b", 2.0), (4, None, 4.0), (5, "e", None)], "k bigint, s string, v double"
    )
    changes = diff_versions(before, after, "k")
    assert {(r["op"], r["k"]) for r in changes.collect()} == {("update", 2), ("delete", 3), ("insert", 5)}
    restored = apply_changes(before, changes, "k")
    assert sorted(map(tuple, restored.collect()), key=lambda r: r[0]) == sorted(
        map(tuple, after.collect()), key=lambda r: r[0]
    )


def test_approx_customer_count_within_two_percent(spark, sf001):
    got = fr.approx_customer_count(spark, sf001).first()[0]
    _, exact = duckdb_rows(sf001, "SELECT COUNT(DISTINCT customer_id) FROM bank_customers")
    assert abs(got - exact[0][0]) <= 0.02 * exact[0][0]


def test_approx_buyers_within_ten_percent(spark, sf001):
    got = {r[0]: r[1] for r in sr.approx_distinct_buyers_per_product(spark, sf001).collect()}
    _, exact = duckdb_rows(
        sf001,
        "SELECT i.product_id, COUNT(DISTINCT o.user_id) FROM order_items i JOIN shop_orders o "
        "ON i.order_id = o.order_id WHERE o.user_id IS NOT NULL AND i.product_id IS NOT NULL GROUP BY 1",
    )
    exact = dict(exact)
    assert set(got) == set(exact)
    assert all(abs(got[p] - n) <= 0.1 * n for p, n in exact.items())


def test_defaults_fill_only_omitted_columns(spark):
    from ledgerloom.sources import add_column, apply_defaults

    # A made-up account row whose file lacks balance, created_at, branch and limit.
    partial = spark.createDataFrame(
        [(1, 10, "Savings", "Active"), (2, None, "Checking", None)],
        "account_id bigint, customer_id bigint, account_type string, account_status string",
    )
    shaped = apply_defaults(partial, "accounts")
    rows = {r["account_id"]: r for r in shaped.collect()}
    assert shaped.columns[:4] == ["account_id", "customer_id", "account_type", "balance"]
    assert all(str(r["balance"]) == "0.00" and r["created_at"] is not None for r in rows.values())
    assert all(r["branch_id"] is None and r["overdraft_limit"] is None for r in rows.values())
    assert rows[2]["account_status"] is None
    kept = add_column(shaped, "balance", "int")
    assert kept.schema["balance"].dataType == shaped.schema["balance"].dataType
    added = add_column(partial, "notes", "string")
    assert [r["notes"] for r in added.collect()] == [None, None]

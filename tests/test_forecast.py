"""Held-out accuracy of the demand forecast against the trailing-mean baseline."""

import os

import pytest

from ledgerloom.plans import sales_reports as sr
from tests.oracle import duckdb_rows

HOLDOUT_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_items), o AS (SELECT DISTINCT * FROM shop_orders),
daily AS (
  SELECT l.product_id, o.order_date AS d, SUM(CASE WHEN l.quantity > 0 THEN l.quantity ELSE 0 END) AS u
  FROM l JOIN o ON l.order_id = o.order_id
  WHERE o.order_date IS NOT NULL AND l.product_id IS NOT NULL GROUP BY 1, 2
),
products AS (SELECT DISTINCT product_id FROM daily WHERE d < DATE '2024-12-04'),
baseline AS (
  SELECT p.product_id, COALESCE(SUM(d.u), 0) / 28.0 AS mean28 FROM products p
  LEFT JOIN daily d ON d.product_id = p.product_id
   AND d.d >= DATE '2024-11-06' AND d.d < DATE '2024-12-04'
  GROUP BY 1
),
days AS (SELECT CAST(unnest(generate_series(DATE '2024-12-04', DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS d)
SELECT p.product_id, days.d, COALESCE(a.u, 0) AS actual, b.mean28
FROM products p CROSS JOIN days
JOIN baseline b ON b.product_id = p.product_id
LEFT JOIN daily a ON a.product_id = p.product_id AND a.d = days.d
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_beats_baseline_on_held_out_days(spark, folder):
    source = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    forecast = {(r[0], r[1]): r[2] for r in sr.inventory_demand_forecast(spark, source).collect()}
    _, truth = duckdb_rows(source, HOLDOUT_SQL)
    assert set(forecast) == {(p, d) for p, d, _, _ in truth}
    assert all(v >= 0 for v in forecast.values())
    model = sum(abs(forecast[(p, d)] - float(a)) for p, d, a, _ in truth)
    baseline = sum(abs(float(m) - float(a)) for _, _, a, m in truth)
    assert model <= 1.05 * baseline
    assert sum(v > 0 for v in forecast.values()) > 0.9 * len(forecast)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restock_plan_matches_summed_daily_forecast(spark, folder):
    source = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    demand: dict = {}
    for product_id, _, units in sr.inventory_demand_forecast(spark, source).collect():
        demand[product_id] = demand.get(product_id, 0.0) + units
    products = spark.read.parquet(os.path.join(source, "products.parquet")).collect()
    suppliers = spark.read.parquet(os.path.join(source, "suppliers.parquet")).collect()
    names: dict = {}
    for s in suppliers:
        if s["supplier_id"] is not None:
            names.setdefault(s["supplier_id"], []).append(s["name"])
    expected = []
    for p in products:
        if p["product_id"] not in demand or p["supplier_id"] not in names:
            continue
        stock = max(float(p["stock_quantity"] or 0), 0.0)
        need = demand[p["product_id"]]
        if need > stock:
            for name in names[p["supplier_id"]]:
                expected.append((p["supplier_id"], name, p["product_id"], round(need - stock, 6)))
    got = [
        (r["supplier_id"], r["supplier_name"], r["product_id"], round(r["shortfall"], 6))
        for r in sr.supplier_restock_plan(spark, source).collect()
    ]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert got

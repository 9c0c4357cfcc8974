"""Inventory planning reports against their reference SQL at sf0.01."""

import pytest

from compare import assert_same
from millrace.plans import inventory as I

CASES = [
    (I.run_material_consumption, I.MATERIAL_CONSUMPTION_SQL),
    (I.run_warehouse_minimums, I.WAREHOUSE_MINIMUMS_SQL),
    (I.run_rotor_stator_minimums, I.ROTOR_STATOR_MINIMUMS_SQL),
    (I.run_inventory_summaries, I.INVENTORY_SUMMARIES_SQL),
    (I.run_seasonal_profile, I.SEASONAL_PROFILE_SQL),
    (I.run_director_stock, I.DIRECTOR_STOCK_SQL),
    (I.run_seasonal_minimums, I.SEASONAL_MINIMUMS_SQL),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, run, sql):
    assert_same(run(spark, sf001), duck001, sql)


def test_seasonal_minimums_has_twelve_months_per_item(spark, sf001):
    df = I.run_seasonal_minimums(spark, sf001)
    counts = {r["n"] for r in df.groupBy("material").count().withColumnRenamed("count", "n").collect()}
    assert counts == {12}


def test_director_stock_covers_every_sheet_item(spark, sf001):
    from millrace.sources.tables import Tables

    plan = I.run_director_stock(spark, sf001)
    assert plan.count() == I.minimums(Tables(spark, sf001).stock_minimum).count()


def test_consumption_grains_add_up_to_the_total(spark, sf001):
    from datetime import date

    from pyspark.sql import functions as F

    from millrace.sources.tables import Tables

    t = Tables(spark, sf001)
    as_of = date(2026, 10, 15)
    total = {r["material"]: r["qty"] for r in I.material_consumption(t, as_of, months=24, grain="total").collect()}
    for grain in ("month", "year"):
        summed = I.material_consumption(t, as_of, months=24, grain=grain).groupBy("material").agg(
            F.sum("qty").alias("qty"))
        got = {r["material"]: r["qty"] for r in summed.collect()}
        assert got.keys() == total.keys()
        assert all(abs(got[m] - total[m]) < 1e-6 for m in total)


def test_wide_seasonal_table_matches_long_rows(spark, sf001):
    long = I.run_seasonal_minimums(spark, sf001)
    wide = I.seasonal_minimums_wide(long).collect()
    by = {(r["material"], r["calendar_month"]): r["minimum"] for r in long.collect()}
    assert len(wide) == len({m for m, _ in by})
    for r in wide:
        for m in range(1, 13):
            assert r[f"m{m:02d}"] == by[(r["material"], m)]

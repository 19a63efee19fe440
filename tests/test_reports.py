"""Organisation names in each report part, and how often a report reads its facts. All rows are made up for the tests."""

from __future__ import annotations

import datetime

from sales_baseline.operators.baseline import mapped_account_org
from sales_baseline.operators.reports import Baseline
from sales_baseline.operators.scenarios import ELECTRO_SCENARIOS, GROOMING_SCENARIOS, Dimensions, routed_sales
from sales_baseline.operators.rollup import PeriodSales
from sales_baseline.operators.period import single_half
from sales_baseline.sources.tables import Tables
from tests.helpers import bundle, dec, rows_of, ts

HALF = [("FY2425", "2H")]
DAY, LOADED = ts(2025, 2, 3), ts(2025, 2, 4)
OPEN, ENDED = datetime.date(9999, 12, 31), datetime.date(2024, 6, 30)
ORGS = [(unit, f"two {unit}", f"three {unit}", f"four {unit}", f"five {unit}", 999912) for unit in (1, 2, 3, 4)] + [
    (2, "old", "old", "old", "old", 202401), (None, "none", "none", "none", "none", 999912)]


def names(unit):
    return tuple(f"{level} {unit}" for level in ("two", "three", "four", "five"))


def test_core_accounts_take_the_latest_assignment_that_names_a_unit(spark):
    rows = [(5, 101, "Laundry", 1, ENDED, "A"), (6, 101, "Laundry", 2, OPEN, "A"), (7, 101, "Laundry", None, OPEN, "A"),
            (8, 107, "Hair Care", 1, OPEN, "A"), (9, 107, "Hair Care", 3, OPEN, "A"), (5, 107, "Hair Care", 4, None, "A"),
            (5, 101, "Laundry", 4, None, "B"), (6, 101, "Laundry", None, OPEN, "C")]
    mapped = spark.createDataFrame(rows, "customer_org_mapping_key long, category_key long, category string, org5_key long, end_date date, fn_code string")
    assert rows_of(mapped_account_org(mapped)) == [("A", 101, 2), ("A", 107, 3), ("B", 101, 4)]


def test_every_report_part_shows_the_accounts_organisation(spark):
    """A scenario's account takes its unit from mapping keys with scenario rows only: key 6 has a later one, but no sale."""
    t = bundle(
        spark, org_units=ORGS,
        product_dim=[(10, "Laundry", "Active"), (20, "Shave Care", "Active"), (30, "Appliances", "Active")],
        customer_dim=[("7", "RT", "C1", "FN One", None, "G-DC", "E-DC")], site_dim=[(70, "7")],
        giv_mapping=[(5, 101, 1, OPEN, "M1", "FN Mapped"), (5, 111, 2, ENDED, "X", "FN X"), (6, 111, 3, OPEN, "C1", "FN One"),
                     (5, 113, 4, OPEN, None, None), (5, 113, 1, ENDED, "C1", "FN One"), (8, 101, None, OPEN, "M2", "WS#Two")],
        ship_facts=[(i, DAY, key, product, "7", 70, dec(amount), LOADED)
                    for i, (key, product, amount) in enumerate([(5, 10, 1), (5, 20, 2), (5, 30, 4), (8, 10, 8)])],
    )
    b = Baseline.for_halves(t, HALF, materialize=False)
    columns = ("fn_code", "category", "org2", "org3", "org4", "org5", "ship_giv")
    assert rows_of(b.core_report.select(*columns)) == [("M1", "Laundry", *names(1), 7.0), ("M2", "Laundry", None, None, None, None, 8.0)]
    assert rows_of(b.grooming_report.select(*columns)) == [("C1", "Shave Care", *names(2), 2.0)]
    assert rows_of(b.electro_report.select(*columns)) == [("C1", "Appliances", *names(4), 4.0)]
    assert rows_of(b.grooming_org.select("fn_code", "category_key", "org5_key")) == [("C1", 111, 2)]
    assert rows_of(b.electro_org.select("fn_code", "category_key", "org5_key")) == [("C1", 113, 4)]


def test_one_pass_over_a_fact_serves_every_rule(spark, small):
    tables = Tables(spark, small)
    sales = PeriodSales(tables, single_half(tables.fiscal_calendar, *HALF[0]))
    for fact in ("ship", "move"):
        routed = routed_sales(sales, Dimensions(tables), fact, GROOMING_SCENARIOS + ELECTRO_SCENARIOS, core=True)
        plan = routed._jdf.queryExecution().executedPlan().toString()
        assert plan.count(f"{fact}_facts.parquet") == 1
        assert {r.rule for r in routed.select("rule").distinct().collect()} > {"core", "patch"}

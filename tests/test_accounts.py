"""Which account a sale counts for, worked out by hand and against the reports. Rows are made up unless read from the tables."""

from __future__ import annotations

import collections
import datetime

import pytest
from pyspark.sql import functions as F

from sales_baseline.operators import accounts
from sales_baseline.operators.reports import Baseline
from sales_baseline.operators.scenarios import ELECTRO_SCENARIOS, GROOMING_SCENARIOS
from sales_baseline.plans import queries
from sales_baseline.sources.tables import Tables
from tests.helpers import bundle, dec, rows_of, ts

HALF = [("FY2425", "2H")]
DAY, LOADED, OPEN = ts(2025, 2, 3), ts(2025, 2, 4), datetime.date(9999, 12, 31)
RULES = GROOMING_SCENARIOS + ELECTRO_SCENARIOS


def ship(line, key, product, party, amount, site=None):
    return (line, DAY, key, product, party, site, dec(amount), LOADED)


def test_a_sale_counts_once_under_its_own_category(spark):
    """Key 5 has two core categories, so the baseline reports its 10 twice; key 6 has no account for the product's category."""
    t = bundle(
        spark, product_dim=[(10, "Laundry", "Active"), (20, "Hair Care", "Active"), (30, "Shave Care", "Active")],
        giv_mapping=[(5, 101, 1, OPEN, "A", None), (5, 107, 1, OPEN, "B", None), (6, 107, 1, OPEN, "C", None)],
        ship_facts=[ship(1, 5, 10, "7", 7), ship(2, 5, 20, "7", 2), ship(3, 5, 30, "7", 1), ship(4, 6, 10, "7", 4), ship(5, None, 10, "7", 8)],
        garp_facts=[(1, DAY, 5, 107, dec(3), LOADED), (2, DAY, 5, 111, dec(9), LOADED), (3, DAY, 5, None, dec(9), LOADED)],
    )
    b = Baseline.for_halves(t, HALF, materialize=False)
    got = accounts.single_count_baseline(b.sales, b.dims, b.mapped)
    assert rows_of(got.select("fn_code", "category", "quarter", "ships_in_giv", "ship_giv", "garp", "reported_ships_in_giv")) == [
        ("A", "Laundry", "Q3", 7.0, 7.0, 0.0, 10.0), ("B", "Hair Care", "Q3", 2.0, 2.0, 3.0, 10.0),
        ("C", "Hair Care", "Q3", 0.0, 0.0, 0.0, 4.0), (None, "Laundry", "Q3", 12.0, 12.0, 0.0, 0.0)]


def test_single_counts_add_up_to_the_gross_of_core_products(spark, small):
    rows = queries.core_single_count_baseline(spark, small).agg(F.sum("ship_giv"), F.sum("move_giv")).first()
    b = Baseline.for_halves(Tables(spark, small), HALF, materialize=False)
    gross = [lines.join(b.dims.products("core"), "prod_key").agg(F.sum("gross")).first()[0] for lines in (b.sales.ship, b.sales.move)]
    assert tuple(rows) == pytest.approx([float(x) for x in gross])
    reported = rows_of(queries.core_baseline_kpis(spark, small).select("fn_code", "category_key", "quarter", "ships_in_giv"))
    assert rows_of(queries.core_single_count_baseline(spark, small).where("reported_ships_in_giv != 0").select(
        "fn_code", "category_key", "quarter", "reported_ships_in_giv")) == [r for r in reported if r[3]]


def test_each_account_of_a_sale_sees_what_scenarios_credit_to_it(spark):
    """The receiver's account C1 gets Shave Care by G1; the site owner's account C2 has the sale too, credited by nothing."""
    def customer(key, code):
        return (key, "RT", code, "FN x", None, "G-DC", "E-NC")

    t = bundle(spark, product_dim=[(20, "Shave Care", "Active"), (30, "Appliances", "Zakka-Appliances")], site_dim=[(70, "8"), (71, "7")],
               customer_dim=[customer("7", "C1"), customer("8", "C2")],
               ship_facts=[ship(1, 5, 20, "07", 3, 70), ship(2, 5, 20, "N/A", 1, 71), ship(3, 5, 30, "7", 5, 71), ship(4, 5, 30, "9", 5, None)])
    b = Baseline.for_halves(t, HALF, materialize=False)
    got = accounts.scenario_coverage(b.sales, b.dims, RULES)
    assert rows_of(got.select("fn_code", "category", "scenario", "credited", "total")) == [
        ("C1", "Appliances", "G4", 5.0, 5.0), ("C1", "Shave Care", "G1", 3.0, 4.0), ("C1", "Shave Care", "none", 1.0, 4.0),
        ("C2", "Shave Care", "none", 3.0, 3.0)]


def test_coverage_credits_what_the_scenarios_report(spark, small):
    expected = collections.Counter()
    for rows in (queries.grooming_scenario_rows(spark, small), queries.electro_scenario_rows(spark, small)):
        for r in rows.where("fn_code is not null").collect():
            expected[r.fn_code, r.category_key, r.scenario] += (r.ship_giv or 0) + (r.move_giv or 0)
    got = {(r.fn_code, r.category_key, r.scenario): r.credited for r in queries.scenario_coverage_by_account(spark, small).where("scenario != 'none'").collect()}
    assert got == pytest.approx(dict(expected)) and got


def test_codes_of_both_sources_differ_null_safely(spark):
    customers = [(key, "RT", code, None, None, None, None) for key, code in (("1", "A"), ("2", None), ("3", "C"))]
    t = bundle(spark, product_dim=[(10, "Laundry", "Active")], customer_dim=customers,
               giv_mapping=[(5, 101, 1, OPEN, "A", None), (6, 101, 1, OPEN, None, None)],
               ship_facts=[ship(1, 5, 10, "01", 1), ship(2, 5, 10, "2", 2), ship(3, 6, 10, "2", 4), ship(4, None, 10, "2", 8),
                           ship(5, 5, 10, "3", 16), ship(6, 5, 10, "3", 32), ship(7, 9, 10, "3", 64), ship(8, 5, 10, "x", 128)])
    b = Baseline.for_halves(t, HALF, materialize=False)
    assert rows_of(accounts.source_conflicts(b.sales, b.dims, t.giv_mapping)) == [
        ("ship", 101, "Laundry", "C", "A", 2, 48.0), ("ship", 101, "Laundry", "C", None, 1, 64.0), ("ship", 101, "Laundry", None, "A", 1, 2.0)]


def test_patch_history_judges_each_half_alone(spark):
    """The account has a mapped sale in the second half only, and two names, so the first half's patch counts twice."""
    t = bundle(spark, product_dim=[(10, "Laundry", "Active")], giv_mapping=[(5, 101, 1, OPEN, "A", None)],
               customer_dim=[("1", "RT", "A", "FN One", "Z-DC", None, None), ("2", "RT", "A", "FN Uno", "Z-DC", None, None)],
               ship_facts=[(1, ts(2024, 8, 1), None, 10, "1", None, dec(4), LOADED), ship(2, None, 10, "1", 2), ship(3, 5, 10, "1", 1)])
    b = Baseline.for_halves(t, [("FY2425", "1H"), ("FY2425", "2H")], divisions=("core",))
    assert rows_of(accounts.patch_history(b.missing, b.ship_patch, b.move_patch)) == [("FY2425", "1H", "A", 2, 8.0, 8.0, 0.0, 0.0)]

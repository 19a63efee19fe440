"""Hand-built cases for the rules that decide which sales count and where.

All rows here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sales_baseline.operators.period import resolve_period, validate_half
from sales_baseline.operators.reports import Baseline
from sales_baseline.operators.scenarios import SCENARIOS, attribute
from tests.helpers import bundle, dec, rows_of, ts

HALF = [("FY2425", "2H")]
OPEN = "9999-12-31"


def d(s):
    import datetime
    return datetime.date.fromisoformat(s)


def ship(day, key, prod, whkey, site, amt, line=1):
    return (line, day, key, prod, whkey, site, None if amt is None else dec(amt), day)


def move(day, key, prod, cust, whkey, site, gross, net, line=1):
    return (line, day, key, prod, cust, whkey, site, dec(gross), dec(net), day)


def customer(key, group, code, name, zflag=None, gflag=None, eflag=None):
    return (key, group, code, name, zflag, gflag, eflag)


def test_half_must_be_1h_or_2h():
    with pytest.raises(ValueError):
        validate_half("3H")


def test_unknown_year_gives_no_rows(spark):
    t = bundle(spark, ship_facts=[ship(ts(2025, 2, 1), 1, 10, "7", None, 100)])
    b = Baseline.for_halves(t, [("FY1999", "2H")], materialize=False)
    out = b.combined_report
    assert out.count() == 0 and len(out.columns) == 18


def test_half_open_period_and_repeated_calendar_day(spark):
    from tests.helpers import calendar_rows
    cal = calendar_rows() + [(ts(2025, 6, 30), "FY2425", "2H", "Q4")]
    t = bundle(spark, fiscal_calendar=cal, ship_facts=[
        ship(ts(2025, 6, 30, 23, 59, 59), 5, 10, "7", None, 100),
        ship(ts(2025, 7, 1), 5, 10, "7", None, 40),
    ])
    p = resolve_period(t.fiscal_calendar, HALF)
    from sales_baseline.operators.rollup import quarter_rollup
    out = rows_of(quarter_rollup(t.ship_facts, p, {"v": "gross_transact_amt"}).select(
        "customer_org_mapping_key", "quarter", "v"))
    assert out == [(5, "Q4", 200.0)]


def test_key_in_two_core_categories_counts_in_each(spark):
    t = bundle(
        spark,
        ship_facts=[ship(ts(2025, 2, 1), 5, 10, "7", None, 100)],
        giv_mapping=[(5, 101, None, d(OPEN), "A1", "FN A"), (5, 107, None, d(OPEN), "A1", "FN A")],
    )
    b = Baseline.for_halves(t, HALF, materialize=False)
    out = rows_of(b.core_kpis.select("fn_code", "category", "ship_giv"))
    assert out == [("A1", "Hair Care", 100.0), ("A1", "Laundry", 100.0)]


def test_latest_version_without_code_drops_the_key(spark):
    t = bundle(
        spark,
        ship_facts=[ship(ts(2025, 2, 1), 5, 10, "7", None, 100)],
        giv_mapping=[(5, 101, 1, d("2020-01-01"), "OLD", "FN OLD"), (5, 101, 1, d(OPEN), None, None)],
    )
    b = Baseline.for_halves(t, HALF, materialize=False)
    assert b.core_kpis.count() == 0


def test_patch_counts_every_name_of_a_missing_code(spark):
    # account P1 is direct (RT, Z-DC) under two names and has no mapping; a Z-NC
    # customer of the same account also counts, since the patch does not recheck flags
    t = bundle(
        spark,
        product_dim=[(10, "Laundry", "Active")],
        customer_dim=[
            customer("7", "RT", "P1", "FN A", " Z-DC ", None, None),
            customer("8", "RT", "P1", "FN B", "Z-DC", None, None),
            customer("9", "RT", "P1", "FN A", "Z-NC", None, None),
        ],
        ship_facts=[ship(ts(2025, 2, 1), 5, 10, "007", None, 100),
                    ship(ts(2025, 2, 2), 5, 10, "9", None, 40, line=2)],
    )
    b = Baseline.for_halves(t, HALF, materialize=False)
    patch = rows_of(b.ship_patch.select("fn_code", "category", "ship_giv", "ships_in_giv"))
    assert patch == [("P1", "Laundry", 280.0, 280.0)]
    report = rows_of(b.core_report.select("fn_code", "fn_name", "dc_ws", "ship_giv"))
    assert report == [("P1", "FN A", "DC", 280.0), ("P1", "FN B", "DC", 280.0)]


def test_core_name_and_channel_fall_back_to_the_code(spark):
    t = bundle(
        spark,
        ship_facts=[ship(ts(2025, 2, 1), 5, 10, "7", None, 100)],
        giv_mapping=[(5, 101, None, d(OPEN), "FN1", None)],
    )
    b = Baseline.for_halves(t, HALF, materialize=False)
    assert rows_of(b.core_report.select("fn_code", "fn_name", "dc_ws")) == [("FN1", "FN1", None)]


def test_null_account_kept_by_grooming_dropped_by_electro(spark):
    t = bundle(
        spark,
        product_dim=[(20, "Shave Care", "Active"), (21, "Oral Care", None)],
        customer_dim=[customer("7", "RT", None, None, None, "G-DC", "E-DC")],
        site_dim=[(70, "7")],
        ship_facts=[ship(ts(2025, 2, 1), 5, 20, "7", 70, 100),
                    ship(ts(2025, 2, 1), 5, 21, "7", 70, 50, line=2)],
    )
    b = Baseline.for_halves(t, HALF, materialize=False)
    g1 = rows_of(attribute(b.sales, b.dims, SCENARIOS["shave_direct_ship"]).select("fn_code", "ship_giv"))
    e2 = attribute(b.sales, b.dims, SCENARIOS["electro_direct_ship"])
    assert g1 == [(None, 100.0)] and e2.count() == 0


def test_null_warehouse_group_passes_no_warehouse_test(spark):
    t = bundle(
        spark,
        product_dim=[(21, "Oral Care", None)],
        customer_dim=[customer("7", "RT", "C1", "FN C", None, "G-DC", "E-DC")],
        warehouse_dim=[("900", None, "W1", "WS#W", "G-DC")],
        site_dim=[(70, "7")],
        move_facts=[move(ts(2025, 2, 1), 5, 21, "7", "900", 70, 100, 90)],
    )
    b = Baseline.for_halves(t, HALF, materialize=False)
    for name in ("shared_direct_move", "electro_direct_move"):
        assert attribute(b.sales, b.dims, SCENARIOS[name]).count() == 0


def test_overlap_code_null_counts_for_electro_not_grooming(spark):
    t = bundle(
        spark,
        product_dim=[(21, "Oral Care", None)],
        customer_dim=[customer("7", "RT", "C1", "FN C", None, "G-DC", "E-DC")],
        site_dim=[(70, "7")],
        ship_facts=[ship(ts(2025, 2, 1), 5, 21, "7", 70, 100)],
    )
    b = Baseline.for_halves(t, HALF, materialize=False)
    assert attribute(b.sales, b.dims, SCENARIOS["shared_direct_ship"]).count() == 0
    e2 = rows_of(attribute(b.sales, b.dims, SCENARIOS["electro_direct_ship"]).select("category_key", "ship_giv"))
    assert e2 == [(112, 100.0), (114, 100.0)]


def test_side_measures_attach_to_every_scenario_row(spark):
    t = bundle(
        spark,
        product_dim=[(20, "Shave Care", "Active")],
        customer_dim=[customer("7", "RT", "C1", "FN C", None, "G-DC", None)],
        ship_facts=[ship(ts(2025, 2, 1), 5, 20, "7", None, 100)],
        move_facts=[move(ts(2025, 2, 1), 5, 20, "7", None, None, 50, 45)],
        garp_facts=[(1, ts(2025, 2, 1), 5, 111, dec(10), ts(2025, 2, 1))],
    )
    b = Baseline.for_halves(t, HALF, materialize=False)
    out = rows_of(b.grooming_measures.select("fn_code", "ships_in_giv", "garp"))
    assert out == [("C1", 150.0, 20.0)]


def test_null_amount_is_zero_in_baseline_but_null_in_scenarios(spark):
    t = bundle(
        spark,
        product_dim=[(20, "Shave Care", "Active")],
        customer_dim=[customer("7", "RT", "C1", "FN C", None, "G-DC", None)],
        giv_mapping=[(5, 101, None, d(OPEN), "A1", "FN A")],
        ship_facts=[ship(ts(2025, 2, 1), 5, 20, "7", None, None)],
    )
    b = Baseline.for_halves(t, HALF, materialize=False)
    assert rows_of(b.core_kpis.select("ship_giv")) == [(0.0,)]
    g = rows_of(b.grooming_measures.select("ships_in_giv", "ship_giv", "move_giv"))
    assert g == [(None, None, 0.0)]


def test_decimal_sums_are_exact_before_turning_double(spark):
    t = bundle(
        spark,
        product_dim=[(20, "Shave Care", "Active")],
        customer_dim=[customer("7", "RT", "C1", "FN C", None, "G-DC", None)],
        ship_facts=[ship(ts(2025, 2, 1), 5, 20, "7", None, "0.1"),
                    ship(ts(2025, 2, 1), 6, 20, "7", None, "0.2", line=2)],
    )
    b = Baseline.for_halves(t, HALF, materialize=False)
    out = b.combined_report.where(F.col("fn_code") == "C1").select("ship_giv").collect()
    assert [r[0] for r in out] == [0.3]


def test_tied_mapping_versions_resolve_to_the_greatest_version(spark):
    from sales_baseline.operators.dimensions import latest_mapping
    t = bundle(spark, giv_mapping=[
        (5, 101, 1, d(OPEN), "A1", "FN A"),
        (5, 101, 2, d(OPEN), "A1", "FN A"),
        (5, 107, None, None, "B1", "FN B"),
    ])
    out = rows_of(latest_mapping(t.giv_mapping).select("category_key", "org5_key", "fn_code"))
    assert out == [(101, 2, "A1"), (107, None, "B1")]
    from sales_baseline.operators.dimensions import latest_account_name
    names = rows_of(latest_account_name(t.giv_mapping))
    assert names == [("A1", "FN A")]


def test_receiver_credits_grooming_and_site_owner_credits_electro(spark):
    # receiver 7 and site owner 8 are different customers
    t = bundle(
        spark,
        product_dim=[(20, "Shave Care", "Active"), (21, "Oral Care", "Active")],
        customer_dim=[customer("7", "RT", "C7", "FN Seven", None, "G-DC", "E-DC"),
                      customer("8", "RT", "C8", "FN Eight", None, "G-DC", "E-DC")],
        site_dim=[(80, "0008")],
        ship_facts=[ship(ts(2025, 2, 1), 5, 20, "7", 80, 100),
                    ship(ts(2025, 2, 1), 5, 21, "7", 80, 60, line=2)],
    )
    b = Baseline.for_halves(t, HALF, materialize=False)
    g1 = rows_of(attribute(b.sales, b.dims, SCENARIOS["shave_direct_ship"]).select("fn_code", "ship_giv"))
    e2 = rows_of(attribute(b.sales, b.dims, SCENARIOS["electro_direct_ship"]).select(
        "fn_code", "category_key", "ship_giv"))
    assert g1 == [("C7", 100.0)]
    assert e2 == [("C8", 112, 60.0), ("C8", 114, 60.0)]


def test_missing_declared_column_fails_before_reading(spark):
    from sales_baseline.sources.tables import MissingColumnsError, Tables
    sites = spark.createDataFrame([(1,)], "site_key bigint")
    with pytest.raises(MissingColumnsError):
        Tables(spark, frames={"site_dim": sites})

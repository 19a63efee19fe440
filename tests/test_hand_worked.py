"""Hand-worked cases for attribution scenarios, target raking, account mixes and incremental totals.

All rows here are made up for the tests.
"""

from __future__ import annotations

import tempfile

import pytest
from sales_baseline.operators.period import resolve_period
from sales_baseline.operators.reports import Baseline
from sales_baseline.operators.scenarios import SCENARIOS, attribute
from tests.helpers import bundle, calendar_rows, rows_of, ts
from tests.test_semantics import HALF, customer, move, ship

DAY = ts(2025, 2, 1)


@pytest.fixture(scope="module")
def scenes(spark):
    """One direct customer (1), one that is not called on (2), an electro (901) and a general warehouse (902)."""
    tables = bundle(
        spark,
        product_dim=[(10, "Shave Care", "Active"), (11, "Oral Care", "Active"), (12, "Oral Care", "Zakka-Oral")],
        category_dim=[(111, "Shave Care"), (112, "Oral Care")],
        customer_dim=[customer("1", "RT", "C1", "FN One", None, "G-DC", "E-DC"),
                      customer("2", "RT", "C2", "FN Two", None, "G-NC", "E-NC")],
        warehouse_dim=[("901", "WS Electro", "W1", "WS#One", "G-DC"), ("902", "WS General", "W2", "WS#Two", "G-DC")],
        site_dim=[(71, "1"), (72, "2")],
        ship_facts=[ship(DAY, 5, 10, "1", 71, 1), ship(DAY, 5, 11, "1", 71, 2), ship(DAY, 5, 12, "1", 71, 4),
                    ship(DAY, 5, 11, "901", 72, 8), ship(DAY, 5, 10, "2", 72, 16)],
        move_facts=[move(DAY, 5, 10, "1", "902", 71, 1, 10), move(DAY, 5, 11, "1", "902", 71, 2, 20),
                    move(DAY, 5, 11, "1", "901", 71, 4, 40), move(DAY, 5, 10, "2", "902", 72, 8, 80),
                    move(DAY, 5, 11, "2", "901", 72, 16, 160)],
    )
    return Baseline.for_halves(tables, HALF, materialize=False)


@pytest.mark.parametrize(("name", "expected"), [
    ("shave_direct_ship", [("C1", 111, 1.0, 0.0, 0.0)]),
    ("shave_direct_move", [("C1", 111, 0.0, 1.0, 10.0)]),
    ("shared_direct_move", [("C1", 112, 0.0, 2.0, 20.0)]),
    ("shared_direct_ship", [("C1", 112, 4.0, 0.0, 0.0)]),
    ("grooming_wholesale_move", [("W2", 111, 0.0, 8.0, 80.0)]),
    ("electro_direct_move", [("C1", 112, 0.0, 4.0, 40.0)]),
    ("electro_direct_ship", [("C1", 112, 2.0, 0.0, 0.0)]),
    ("electro_wholesale_ship", [("W1", 112, 8.0, 0.0, 0.0)]),
    ("electro_wholesale_move", [("W1", 112, 0.0, 16.0, 160.0)]),
])
def test_each_scenario_credits_its_own_sales(scenes, name, expected):
    got = attribute(scenes.sales, scenes.dims, SCENARIOS[name])
    assert rows_of(got.select("fn_code", "category_key", "ship_giv", "move_giv", "move_niv")) == expected


def test_indirect_sales_of_an_unmapped_direct_account_are_patched(spark):
    t = bundle(
        spark,
        product_dim=[(10, "Laundry", "Active"), (20, "Shave Care", "Active")],
        customer_dim=[customer("7", "RT", "P1", "FN One", "Z-DC"), customer("8", "RT", "M1", "FN Mapped", "Z-DC")],
        giv_mapping=[(6, 101, None, None, "M1", "FN Mapped")],
        move_facts=[move(DAY, 5, 10, "07", "900", None, 100, 90), move(DAY, 5, 20, "7", "900", None, 1, 1),
                    move(DAY, 6, 10, "8", "900", None, 40, 30)],
    )
    b = Baseline.for_halves(t, HALF, materialize=False)
    got = b.move_patch.select("fn_code", "category", "quarter", "ships_in_giv", "ship_giv", "move_giv", "move_niv")
    assert rows_of(got) == [("P1", "Laundry", "Q3", 100.0, 0.0, 100.0, 90.0)]


def test_time_between_two_halves_is_not_read(spark):
    calendar = calendar_rows("FY2324") + calendar_rows("FY2425")
    t = bundle(spark, fiscal_calendar=calendar)
    apart = resolve_period(t.fiscal_calendar, [("FY2324", "2H"), ("FY2425", "2H")])
    assert [(str(a), str(b)) for a, b in apart.ranges] == [("2024-01-01", "2024-07-01"), ("2025-01-01", "2025-07-01")]
    whole_year = resolve_period(t.fiscal_calendar, [("FY2425", "1H"), ("FY2425", "2H")])
    assert [(str(a), str(b)) for a, b in whole_year.ranges] == [("2024-07-01", "2025-07-01")]

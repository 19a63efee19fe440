"""One function per query of the baseline library, each taking (spark, root).

``root`` holds the input tables (see :mod:`sales_baseline.sources.tables`).
Queries of one fiscal half default to FY2425 2H; every measure is the exact
decimal sum turned into double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_baseline.config import DEFAULT_FY, DEFAULT_HALF, MEASURES
from sales_baseline.functions import as_double, exact_sum
from sales_baseline.operators import accounts
from sales_baseline.operators import baseline as core_ops
from sales_baseline.operators import dimensions as dim
from sales_baseline.operators.period import (
    period_bounds as bounds_of,
    period_days as days_of,
    single_half,
    validate_half,
)
from sales_baseline.operators.reports import DIVISIONS, Baseline, single_report, sort_report
from sales_baseline.operators.rollup import KEY, quarter_category_rollup, quarter_rollup
from sales_baseline.operators.scenarios import (
    ELECTRO_SCENARIOS,
    GROOMING_SCENARIOS,
    SCENARIOS,
    attribute,
    unattributed_sales,
)
from sales_baseline.plans.storage import checkpoint_dir
from sales_baseline.sources.tables import (
    COMBINED_REPORT_INPUTS,
    ELECTRO_REPORT_INPUTS,
    Tables,
)

SCENARIO_COLUMNS = (KEY, "category_key", "category", "quarter", "fn_code", "fn_name", "dc_ws",
                    "z_e", "ship_giv", "move_giv", "move_niv")
#: Divisions of the combined report.
COMBINED = ("core", "grooming")
KPI_COLUMNS = ("fn_code", "category_key", "category", "z_e", "quarter", *MEASURES)
SCENARIO_MEASURE_COLUMNS = ("fn_code", "fn_name", "dc_ws", "category_key", "category", "z_e",
                            "quarter", *MEASURES)


def build(spark: SparkSession, root: str, fy: str = DEFAULT_FY, half: str = DEFAULT_HALF,
          materialize: bool = True, inputs: tuple[str, ...] = (), divisions: tuple[str, ...] = DIVISIONS) -> Baseline:
    """The report stages of one fiscal half over the tables under ``root``.

    ``inputs`` are checked for their declared columns before anything is read.
    """
    validate_half(half)
    checkpoint_dir(spark)
    tables = Tables(spark, root).require(inputs)
    return Baseline.for_halves(tables, [(fy, half)], materialize, divisions)


def _period(spark: SparkSession, root: str, fy: str, half: str):
    tables = Tables(spark, root)
    return tables, single_half(tables.fiscal_calendar, fy, half)


# periods and dimensions --------------------------------------------------------

def period_days(spark: SparkSession, root: str, fy: str = DEFAULT_FY,
                half: str = DEFAULT_HALF) -> DataFrame:
    """Days of one fiscal half with their quarter label."""
    validate_half(half)
    calendar = Tables(spark, root).fiscal_calendar
    return days_of(calendar, [(fy, half)]).select("day", "quarter")


def period_bounds(spark: SparkSession, root: str, fy: str = DEFAULT_FY,
                  half: str = DEFAULT_HALF) -> DataFrame:
    """Half-open timestamp range of one fiscal half (one row; NULLs when it has no days)."""
    validate_half(half)
    calendar = Tables(spark, root).fiscal_calendar
    return bounds_of(days_of(calendar, [(fy, half)]))


def latest_org(spark: SparkSession, root: str) -> DataFrame:
    """Current organisation names per lowest-level unit."""
    return dim.latest_org(Tables(spark, root).org_units)


def category_scopes(spark: SparkSession, root: str) -> DataFrame:
    """Category keys of the core, grooming and electro scopes."""
    return dim.category_scopes(Tables(spark, root).category_dim)


def product_categories(spark: SparkSession, root: str) -> DataFrame:
    """Products of each scope with category and overlap code."""
    t = Tables(spark, root)
    return dim.product_categories(t.product_dim, t.category_dim)


def latest_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Latest assignment per mapping key and category."""
    return dim.latest_mapping(Tables(spark, root).giv_mapping)


def latest_mapping_core(spark: SparkSession, root: str) -> DataFrame:
    """Latest assignment per mapping key and core category."""
    t = Tables(spark, root)
    return dim.latest_mapping_core(t.giv_mapping, t.category_dim)


def latest_account_name(spark: SparkSession, root: str) -> DataFrame:
    """Latest name of each account code."""
    return dim.latest_account_name(Tables(spark, root).giv_mapping)


def conformed_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer master with integer keys and division flags."""
    return dim.conformed_customers(Tables(spark, root).customer_dim)


def conformed_warehouses(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse master with integer keys."""
    return dim.conformed_warehouses(Tables(spark, root).warehouse_dim)


def conformed_sites(spark: SparkSession, root: str) -> DataFrame:
    """Ship-to site to owning party."""
    return dim.conformed_sites(Tables(spark, root).site_dim)


# rollups --------------------------------------------------------------------------

def _rollup(spark, root, table, measures, fy, half):
    tables, period = _period(spark, root, fy, half)
    out = quarter_rollup(tables[table], period, measures)
    return as_double(out.select(KEY, "quarter", *measures), measures)


def ship_quarter_rollup(spark: SparkSession, root: str, fy: str = DEFAULT_FY,
                        half: str = DEFAULT_HALF) -> DataFrame:
    """Shipment gross per mapping key and quarter of one half."""
    return _rollup(spark, root, "ship_facts", {"ship_giv": "gross_transact_amt"}, fy, half)


def move_quarter_rollup(spark: SparkSession, root: str, fy: str = DEFAULT_FY,
                        half: str = DEFAULT_HALF) -> DataFrame:
    """Indirect-sale gross and net per mapping key and quarter of one half."""
    return _rollup(spark, root, "move_facts",
                   {"move_giv": "gross_transact_amt", "move_niv": "net_transact_amt"}, fy, half)


def garp_quarter_rollup(spark: SparkSession, root: str, fy: str = DEFAULT_FY,
                        half: str = DEFAULT_HALF) -> DataFrame:
    """garp per mapping key and quarter of one half, any category."""
    return _rollup(spark, root, "garp_facts", {"garp": "garp_value"}, fy, half)


def outbound_quarter_rollup(spark: SparkSession, root: str, fy: str = DEFAULT_FY,
                            half: str = DEFAULT_HALF) -> DataFrame:
    """outbound per mapping key and quarter of one half, any category."""
    return _rollup(spark, root, "outbound_facts", {"outbound": "giv_outbound"}, fy, half)


def _category_rollup(spark, root, table, measure, name, fy, half):
    tables, period = _period(spark, root, fy, half)
    out = quarter_category_rollup(tables[table], period, measure, name)
    return as_double(out.select(KEY, "category_key", "quarter", name), [name])


def garp_quarter_category_rollup(spark: SparkSession, root: str, fy: str = DEFAULT_FY,
                                 half: str = DEFAULT_HALF) -> DataFrame:
    """garp per mapping key, category key and quarter of one half."""
    return _category_rollup(spark, root, "garp_facts", "garp_value", "garp", fy, half)


def outbound_quarter_category_rollup(spark: SparkSession, root: str, fy: str = DEFAULT_FY,
                                     half: str = DEFAULT_HALF) -> DataFrame:
    """outbound per mapping key, category key and quarter of one half."""
    return _category_rollup(spark, root, "outbound_facts", "giv_outbound", "outbound", fy, half)


def aligned_quarter_measures(spark: SparkSession, root: str) -> DataFrame:
    """Five measures per mapping key and quarter seen in any fact of the half."""
    b = build(spark, root, materialize=False)
    cols = ("ship_giv", "move_giv", "move_niv", "garp", "outbound")
    return as_double(b.aligned.select(KEY, "quarter", *cols), cols)


# core division --------------------------------------------------------------------

def mapped_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Latest core assignment per mapping key and category, with a code."""
    t = Tables(spark, root)
    return core_ops.mapped_accounts(t.giv_mapping, t.category_dim)


def mapped_account_org(spark: SparkSession, root: str) -> DataFrame:
    """Organisation unit of each core account and category."""
    t = Tables(spark, root)
    return core_ops.mapped_account_org(core_ops.mapped_accounts(t.giv_mapping, t.category_dim))


def core_baseline_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Core baseline by account, category and quarter through the latest mapping."""
    b = build(spark, root, materialize=False)
    return as_double(b.core_kpis.select(*KPI_COLUMNS), MEASURES)


def direct_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Direct retail accounts of the core division with every name."""
    return core_ops.direct_accounts(dim.conformed_customers(Tables(spark, root).customer_dim))


def missing_direct_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Direct accounts the mapped baseline never reaches in the half."""
    b = build(spark, root, materialize=False)
    return b.missing.select("fn_code", "fn_name")


def core_ship_patch(spark: SparkSession, root: str) -> DataFrame:
    """Shipment patch for missing direct accounts."""
    b = build(spark, root, divisions=("core",))
    return as_double(b.ship_patch.select(*KPI_COLUMNS), MEASURES)


def core_move_patch(spark: SparkSession, root: str) -> DataFrame:
    """Indirect-sale patch for missing direct accounts."""
    b = build(spark, root, divisions=("core",))
    return as_double(b.move_patch.select(*KPI_COLUMNS), MEASURES)


def core_patched_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Core baseline plus both patches."""
    b = build(spark, root, divisions=("core",))
    return as_double(b.core_patched.select(*KPI_COLUMNS), MEASURES)


def core_report(spark: SparkSession, root: str) -> DataFrame:
    """Core part of the report with names, channel and organisation."""
    b = build(spark, root, divisions=("core",))
    return as_double(single_report(b.core_report), MEASURES)


# attribution scenarios -----------------------------------------------------------

def _scenario(spark: SparkSession, root: str, name: str) -> DataFrame:
    b = build(spark, root, materialize=False)
    rows = attribute(b.sales, b.dims, SCENARIOS[name])
    return as_double(rows.select(*SCENARIO_COLUMNS), ("ship_giv", "move_giv", "move_niv"))


def shave_direct_ship(spark: SparkSession, root: str) -> DataFrame:
    """G1: Shave Care shipments to G-DC retail customers."""
    return _scenario(spark, root, "shave_direct_ship")


def shave_direct_move(spark: SparkSession, root: str) -> DataFrame:
    """G2: Shave Care indirect sales to G-DC retail customers."""
    return _scenario(spark, root, "shave_direct_move")


def shared_direct_move(spark: SparkSession, root: str) -> DataFrame:
    """G3: Oral Care and Appliances indirect sales through non-electro warehouses."""
    return _scenario(spark, root, "shared_direct_move")


def shared_direct_ship(spark: SparkSession, root: str) -> DataFrame:
    """G4: overlap Oral Care and Appliances shipments to G-DC retail customers."""
    return _scenario(spark, root, "shared_direct_ship")


def grooming_wholesale_move(spark: SparkSession, root: str) -> DataFrame:
    """G5: indirect sales to G-NC customers through G-DC warehouses, credited to the warehouse."""
    return _scenario(spark, root, "grooming_wholesale_move")


def electro_direct_move(spark: SparkSession, root: str) -> DataFrame:
    """E1: electro indirect sales through WS Electro warehouses to E-DC site owners."""
    return _scenario(spark, root, "electro_direct_move")


def electro_direct_ship(spark: SparkSession, root: str) -> DataFrame:
    """E2: electro shipments to sites owned by E-DC retail customers."""
    return _scenario(spark, root, "electro_direct_ship")


def electro_wholesale_ship(spark: SparkSession, root: str) -> DataFrame:
    """E3: electro shipments to WS Electro warehouses for E-NC site owners."""
    return _scenario(spark, root, "electro_wholesale_ship")


def electro_wholesale_move(spark: SparkSession, root: str) -> DataFrame:
    """E4: electro indirect sales through WS Electro warehouses to E-NC site owners."""
    return _scenario(spark, root, "electro_wholesale_move")


def _rows(b: Baseline, which: str) -> DataFrame:
    rows = b.grooming_rows if which == "grooming" else b.electro_rows
    return as_double(rows.select("scenario", *SCENARIO_COLUMNS), ("ship_giv", "move_giv", "move_niv"))


def grooming_scenario_rows(spark: SparkSession, root: str) -> DataFrame:
    """The five grooming scenarios stacked."""
    return _rows(build(spark, root, divisions=("grooming",)), "grooming")


def electro_scenario_rows(spark: SparkSession, root: str) -> DataFrame:
    """The four electro scenarios stacked."""
    return _rows(build(spark, root, divisions=("electro",)), "electro")


def grooming_scenario_measures(spark: SparkSession, root: str) -> DataFrame:
    """Grooming rows with side measures, by account, channel, category and quarter."""
    b = build(spark, root, divisions=("grooming",))
    return as_double(b.grooming_measures.select(*SCENARIO_MEASURE_COLUMNS), MEASURES)


def electro_scenario_measures(spark: SparkSession, root: str) -> DataFrame:
    """Electro rows with side measures, by account, channel, category and quarter."""
    b = build(spark, root, divisions=("electro",))
    return as_double(b.electro_measures.select(*SCENARIO_MEASURE_COLUMNS), MEASURES)


def grooming_account_org(spark: SparkSession, root: str) -> DataFrame:
    """Organisation unit per grooming account and category."""
    b = build(spark, root, divisions=("grooming",))
    return b.grooming_org.select("fn_code", "category_key", "org5_key")


def electro_account_org(spark: SparkSession, root: str) -> DataFrame:
    """Organisation unit per electro account and category."""
    b = build(spark, root, divisions=("electro",))
    return b.electro_org.select("fn_code", "category_key", "org5_key")


def grooming_report(spark: SparkSession, root: str) -> DataFrame:
    """Grooming part of the report in the 16-column layout."""
    b = build(spark, root, divisions=("grooming",))
    return as_double(single_report(b.grooming_report), MEASURES)


def core_single_count_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Core baseline with each sale under its own category, beside the reported ships-in."""
    b = build(spark, root, materialize=False)
    measures = (*MEASURES, "reported_ships_in_giv")
    return as_double(accounts.single_count_baseline(b.sales, b.dims, b.mapped).drop("fy", "half"), measures)


def scenario_coverage_by_account(spark: SparkSession, root: str) -> DataFrame:
    """Share of each account's grooming-category sales that every scenario credits to it."""
    b = build(spark, root, materialize=False)
    rows = as_double(accounts.scenario_coverage(b.sales, b.dims, GROOMING_SCENARIOS + ELECTRO_SCENARIOS), ("credited", "total"))
    share = F.when(F.col("total") != 0, F.col("credited") / F.col("total"))
    return rows.select("fn_code", "category_key", "category", "scenario", "credited", "total", share.alias("share"))


def account_source_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Sales whose account differs between the customer master and the mapping."""
    b = build(spark, root, materialize=False)
    return as_double(accounts.source_conflicts(b.sales, b.dims, b.tables.giv_mapping), ["gross"])


def unattributed_grooming_sales(spark: SparkSession, root: str) -> DataFrame:
    """Grooming-category sales no grooming scenario credits."""
    b = build(spark, root, materialize=True)
    out = unattributed_sales(b.sales, b.dims, "grooming", GROOMING_SCENARIOS)
    return as_double(out.drop("fy", "half"), ["gross"])


def unattributed_electro_sales(spark: SparkSession, root: str) -> DataFrame:
    """Electro-category sales no electro scenario credits."""
    b = build(spark, root, materialize=True)
    out = unattributed_sales(b.sales, b.dims, "electro", ELECTRO_SCENARIOS)
    return as_double(out.drop("fy", "half"), ["gross"])


# the two statements ------------------------------------------------------------

def combined_report_frame(spark: SparkSession, root: str, fy: str = DEFAULT_FY,
                          half: str = DEFAULT_HALF) -> DataFrame:
    """Core and grooming report of one half, sorted (not written)."""
    return single_report(build(spark, root, fy, half, inputs=COMBINED_REPORT_INPUTS, divisions=COMBINED).combined_report)


def electro_report_frame(spark: SparkSession, root: str, fy: str = DEFAULT_FY,
                         half: str = DEFAULT_HALF) -> DataFrame:
    """Electro report of one half, sorted (not written)."""
    return single_report(build(spark, root, fy, half, inputs=ELECTRO_REPORT_INPUTS, divisions=("electro",)).electro_baseline)


# analyses on the reports ------------------------------------------------------------

CURRENT = (DEFAULT_FY, DEFAULT_HALF)
PRIOR = ("FY2324", DEFAULT_HALF)


def _two_halves(spark: SparkSession, root: str) -> Baseline:
    checkpoint_dir(spark)
    return Baseline.for_halves(Tables(spark, root), [PRIOR, CURRENT], divisions=COMBINED)


def _both_reports(spark: SparkSession, root: str) -> tuple[Baseline, DataFrame]:
    b = build(spark, root)
    return b, b.combined_report.unionByName(b.electro_baseline)


# analyses on the facts --------------------------------------------------------------


TREND_HISTORY = tuple((fy, q) for fy in ("FY2324", "FY2425") for q in ("Q1", "Q2", "Q3", "Q4"))
TREND_HORIZON = tuple(("FY2526", q) for q in ("Q1", "Q2", "Q3", "Q4"))


# write-side jobs -------------------------------------------------------------------

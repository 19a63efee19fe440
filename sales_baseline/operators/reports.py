"""Report assembly: the core, grooming and electro parts in the shared 16-column layout.

:class:`Baseline` builds every stage of the reports for one set of fiscal halves
and keeps each stage as a lazily built DataFrame, so a caller can stop at any
stage. Fact-derived stages carry ``fy`` and ``half``; one build can compute
several halves with a single scan of each fact.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sales_baseline.config import MEASURES, REPORT_COLUMNS, REPORT_SORT
from sales_baseline.functions import as_double, channel_of
from sales_baseline.operators import baseline as core
from sales_baseline.operators.dimensions import latest_account_name
from sales_baseline.operators.period import PERIOD_KEYS, Period, resolve_period, validate_half
from sales_baseline.operators.rollup import KEY, PeriodSales, aligned_quarter_measures, fact_measures, split_sums
from sales_baseline.operators.scenarios import (
    DIRECT_SALE,
    ELECTRO_SCENARIOS,
    EVERY_SALE,
    GROOMING_SCENARIOS,
    Dimensions,
    routed_sales,
    scenario_account_org,
    scenario_measures,
    scenario_rows,
)
from sales_baseline.sources.tables import Tables

P = list(PERIOD_KEYS)
DIVISIONS = ("core", "grooming", "electro")


def with_org(rows: DataFrame, account_org: DataFrame, orgs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Attach org2..org5 through the account's organisation unit; NULL when either lookup fails."""
    return rows.join(account_org, list(keys), "left").join(orgs, "org5_key", "left")


def sort_report(df: DataFrame) -> DataFrame:
    """Ascending by fn_code, quarter, category, dc_ws; NULLs first."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in REPORT_SORT])


class Baseline:
    """All stages of the baseline reports for the fiscal halves of ``period``.

    ``divisions`` names those whose stages will be asked for: each fact is read
    once for all of them. ``materialize`` checkpoints the small stages that the
    full reports read more than once; without it, a stage reads what it needs.
    """

    def __init__(self, tables: Tables, period: Period, materialize: bool = True, divisions: Sequence[str] = DIVISIONS):
        self.tables = tables
        self.period = period
        self.materialize = materialize
        self.divisions = tuple(divisions)

    def _shared(self, df: DataFrame) -> DataFrame:
        """A stage summed from the facts and read twice: checkpointed in full builds.

        These stages are small (bounded by accounts, categories and quarters),
        so writing them once is cheaper than reading the facts again for the
        second reader, and it keeps later plans short.
        """
        return df.checkpoint(eager=True) if self.materialize else df

    @classmethod
    def for_halves(cls, tables: Tables, halves: Sequence[tuple[str, str]],
                   materialize: bool = True, divisions: Sequence[str] = DIVISIONS) -> Baseline:
        for _, half in halves:
            validate_half(half)
        return cls(tables, resolve_period(tables.fiscal_calendar, halves), materialize, divisions)

    def split(self, part: Column) -> tuple[Baseline, Baseline]:
        """A build of the fact rows that meet ``part`` and one of all rows, from one pass over each fact.

        ``part`` may name a fact's columns, ``fy`` and ``half``.
        """
        both, *builds = (Baseline(self.tables, self.period, divisions=self.divisions) for _ in range(3))
        both.sales = PeriodSales(self.tables, self.period, part)
        routed, side = {fact: split_sums(rows) for fact, rows in both.routed.items()}, split_sums(both.side)
        for i, build in enumerate(builds):
            build.routed, build.side = {fact: rows[i] for fact, rows in routed.items()}, side[i]
        return tuple(builds)

    # shared inputs --------------------------------------------------------
    @cached_property
    def sales(self) -> PeriodSales:
        return PeriodSales(self.tables, self.period)

    @cached_property
    def dims(self) -> Dimensions:
        return Dimensions(self.tables)

    @cached_property
    def routed(self) -> dict[str, DataFrame]:
        """Sums of shipments and indirect sales for every rule of ``divisions``, from one pass over each."""
        scenarios = [s for s in GROOMING_SCENARIOS + ELECTRO_SCENARIOS if s.scope in self.divisions]
        return {fact: self._shared(routed_sales(self.sales, self.dims, fact, scenarios, "core" in self.divisions))
                for fact in ("ship", "move")}

    @cached_property
    def side(self) -> DataFrame:
        """garp and outbound per mapping key, category and quarter, from one pass over each."""
        return self._shared(self.sales.side)

    @cached_property
    def orgs(self) -> DataFrame:
        return self.dims.orgs

    # core division --------------------------------------------------------
    @cached_property
    def aligned(self) -> DataFrame:
        if not self.materialize:
            return aligned_quarter_measures(fact_measures(self.sales))
        keys = (*P, KEY, "quarter")
        ship, move = (self.routed[fact].where(F.col("rule") == EVERY_SALE) for fact in ("ship", "move"))
        return aligned_quarter_measures([
            ship.select(*keys, F.col("gross").alias("ship_giv")),
            move.select(*keys, F.col("gross").alias("move_giv"), F.col("net").alias("move_niv")),
            self.side.select(*keys, "garp", "outbound")])

    @cached_property
    def mapped(self) -> DataFrame:
        return core.mapped_accounts(self.tables.giv_mapping, self.tables.category_dim)

    @cached_property
    def mapped_org(self) -> DataFrame:
        return core.mapped_account_org(self.mapped)

    @cached_property
    def core_kpis(self) -> DataFrame:
        return self._shared(core.core_baseline_kpis(self.aligned, self.mapped))

    @cached_property
    def direct(self) -> DataFrame:
        return core.direct_accounts(self.dims.customers)

    @cached_property
    def missing(self) -> DataFrame:
        return core.missing_direct_accounts(self.direct, self.core_kpis, self.period.halves)

    @cached_property
    def ship_patch(self) -> DataFrame:
        return core.core_ship_patch(self.routed["ship"].where(F.col("rule") == DIRECT_SALE), self.missing)

    @cached_property
    def move_patch(self) -> DataFrame:
        return core.core_move_patch(self.routed["move"].where(F.col("rule") == DIRECT_SALE), self.missing)

    @cached_property
    def core_patched(self) -> DataFrame:
        return core.core_patched_kpis(self.core_kpis, self.ship_patch, self.move_patch)

    @cached_property
    def core_report(self) -> DataFrame:
        """Patched core measures with account name, channel and organisation names.

        Each row repeats once per direct-account name of its code. The name is
        the latest mapping name, else the direct name, else the code; the
        channel comes from that name's prefix, never from the code.
        """
        direct = self.direct.select("fn_code", F.col("fn_name").alias("direct_name"))
        latest = latest_account_name(self.tables.giv_mapping).select(
            "fn_code", F.col("fn_name").alias("latest_name")
        )
        rows = self.core_patched.join(direct, "fn_code", "left").join(latest, "fn_code", "left")
        rows = with_org(rows, self.mapped_org, self.orgs, ["fn_code", "category_key"])
        named = F.coalesce(F.col("latest_name"), F.col("direct_name"))
        return rows.select(
            *P,
            "fn_code",
            F.coalesce(named, F.col("fn_code")).alias("fn_name"),
            channel_of(named).alias("dc_ws"),
            "category", "z_e", "quarter", "org2", "org3", "org4", "org5",
            *MEASURES,
        )

    # grooming division ----------------------------------------------------
    @cached_property
    def grooming_rows(self) -> DataFrame:
        return scenario_rows(self.routed, GROOMING_SCENARIOS)

    @cached_property
    def grooming_measures(self) -> DataFrame:
        return scenario_measures(self.grooming_rows, self.side)

    @cached_property
    def grooming_org(self) -> DataFrame:
        return scenario_account_org(self.grooming_rows, self.tables.giv_mapping)

    @cached_property
    def grooming_report(self) -> DataFrame:
        rows = with_org(self.grooming_measures, self.grooming_org, self.orgs,
                        [*P, "fn_code", "category_key"])
        return rows.select(*P, *REPORT_COLUMNS)

    # electro division -----------------------------------------------------
    @cached_property
    def electro_rows(self) -> DataFrame:
        return scenario_rows(self.routed, ELECTRO_SCENARIOS)

    @cached_property
    def electro_measures(self) -> DataFrame:
        return scenario_measures(self.electro_rows, self.side)

    @cached_property
    def electro_org(self) -> DataFrame:
        return scenario_account_org(self.electro_rows, self.tables.giv_mapping)

    @cached_property
    def electro_report(self) -> DataFrame:
        rows = with_org(self.electro_measures, self.electro_org, self.orgs,
                        [*P, "fn_code", "category_key"])
        return rows.select(*P, *REPORT_COLUMNS)

    # the two statements ---------------------------------------------------
    @cached_property
    def combined_report(self) -> DataFrame:
        """Core rows followed by grooming rows, duplicates kept, measures as double."""
        core_part = self.core_report.select(*P, *REPORT_COLUMNS)
        return as_double(core_part.unionByName(self.grooming_report), MEASURES)

    @cached_property
    def electro_baseline(self) -> DataFrame:
        return as_double(self.electro_report, MEASURES)


def single_report(df: DataFrame) -> DataFrame:
    """One half's report: the 16 columns, sorted."""
    return sort_report(df.select(*REPORT_COLUMNS))

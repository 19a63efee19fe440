"""Quarter rollups of the facts, and the period's sales that every report reads.

Rollups sum straight to mapping key and quarter. A hot mapping key (one retail
chain may carry a large share of all rows) is collapsed by map-side partial
aggregation, so no reducer sees more than one row per group and task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sales_baseline.functions import money, money_zero, party_key
from sales_baseline.operators.period import PERIOD_KEYS, Period, in_period
from sales_baseline.sources.tables import Tables

KEY = "customer_org_mapping_key"
P = list(PERIOD_KEYS)


def _sum(c: str | Column) -> Column:
    return money(F.sum(c))


def quarter_rollup(fact: DataFrame, period: Period, measures: dict[str, str]) -> DataFrame:
    """fy, half, mapping key, quarter and the exact sum of each measure column.

    Every fact row counts once per matching calendar row; a NULL key is its own
    group; a sum is NULL only when all its values are NULL.
    """
    rows = in_period(fact, period)
    return rows.groupBy(*P, KEY, "quarter").agg(*[_sum(src).alias(dst) for dst, src in measures.items()])


def quarter_category_rollup(fact: DataFrame, period: Period, measure: str, name: str) -> DataFrame:
    """As :func:`quarter_rollup`, also keyed by the fact's category (``sl_category_key``)."""
    rows = in_period(fact, period)
    return rows.groupBy(*P, KEY, F.col("sl_category_key").alias("category_key"), "quarter").agg(
        _sum(measure).alias(name)
    )


#: Marks the lines of a part of the sales, and begins the names of the part's own sums.
PART = "part"


def sums_of(measures: dict[str, tuple[Callable[[Column], Column], Column]], part: bool) -> list[Column]:
    """Each measure, given by its aggregate and its value, over a group's lines; with ``part`` also over those of the part."""
    whole = [how(value).alias(name) for name, (how, value) in measures.items()]
    inside = [how(F.when(F.col(PART), value)).alias(f"{PART}_{name}") for name, (how, value) in measures.items()]
    return [*whole, *inside, F.max(PART).alias(PART)] if part else whole


def split_sums(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sums made with a part: those of the part, in groups that have lines of it, and those of all lines."""
    own = [c for c in rows.columns if c.startswith(f"{PART}_")]
    whole = rows.drop(PART, *own)
    return rows.where(PART).select(*[F.col(f"{PART}_{c}").alias(c) if f"{PART}_{c}" in own else c for c in whole.columns]), whole


class PeriodSales:
    """The four facts of a period, ready for attribution. Nothing is read before it is asked for.

    ``ship`` and ``move`` are single sales lines with ``gross`` (and ``net``) and
    party keys as integers. Whoever reads them first joins the few products and
    accounts of interest and then sums, so the sums stay small and only the needed
    columns and rows are shuffled. With ``part``, a condition on a fact's row and its
    fy and half, lines carry a mark and sums are made of that part too.
    """

    def __init__(self, tables: Tables, period: Period, part: Column | None = None):
        self.tables, self.period, self.part = tables, period, part
        self._mark = [] if part is None else [part.alias(PART)]

    @cached_property
    def ship(self) -> DataFrame:
        """fy, half, quarter, mapping key, prod_key, whkey, ship_to_site_key, gross, rows (always 1)."""
        return in_period(self.tables.ship_facts, self.period).select(
            *P, *self._mark, "quarter", KEY, "prod_key", party_key("whkey").alias("whkey"), "ship_to_site_key",
            F.col("gross_transact_amt").alias("gross"), F.lit(1).cast("long").alias("rows"))

    @cached_property
    def move(self) -> DataFrame:
        """As ``ship``, with cust_key and net too."""
        return in_period(self.tables.move_facts, self.period).select(
            *P, *self._mark, "quarter", KEY, "prod_key", party_key("cust_key").alias("cust_key"), party_key("whkey").alias("whkey"),
            "ship_to_site_key", F.col("gross_transact_amt").alias("gross"), F.col("net_transact_amt").alias("net"),
            F.lit(1).cast("long").alias("rows"))

    @cached_property
    def garp(self) -> DataFrame:
        """fy, half, quarter, mapping key, category_key, garp."""
        return in_period(self.tables.garp_facts, self.period).select(
            *P, *self._mark, "quarter", KEY, F.col("sl_category_key").alias("category_key"), F.col("garp_value").alias("garp"))

    @cached_property
    def outbound(self) -> DataFrame:
        """fy, half, quarter, mapping key, category_key, outbound."""
        return in_period(self.tables.outbound_facts, self.period).select(
            *P, *self._mark, "quarter", KEY, F.col("sl_category_key").alias("category_key"), F.col("giv_outbound").alias("outbound"))

    @cached_property
    def side(self) -> DataFrame:
        """garp and outbound per mapping key, category and quarter, in one aggregate.

        A measure without rows in a group is NULL, as is one whose values are all NULL.
        """
        return self.garp.unionByName(self.outbound, allowMissingColumns=True).groupBy(*P, "quarter", KEY, "category_key").agg(
            *sums_of({name: (_sum, F.col(name)) for name in ("garp", "outbound")}, self.part is not None))


def fact_measures(sales: PeriodSales) -> tuple[DataFrame, ...]:
    """The measures of each fact's single lines, by period, mapping key and quarter."""
    keys = (*P, KEY, "quarter")
    return (sales.ship.select(*keys, F.col("gross").alias("ship_giv")),
            sales.move.select(*keys, F.col("gross").alias("move_giv"), F.col("net").alias("move_niv")),
            sales.garp.select(*keys, "garp"), sales.outbound.select(*keys, "outbound"))


def aligned_quarter_measures(parts: Sequence[DataFrame]) -> DataFrame:
    """Five measures side by side per period, mapping key and quarter seen in any fact.

    ``parts`` are single lines or sums of the facts. All go through one aggregate,
    whose map-side part collapses a hot key before the shuffle. A missing or
    all-NULL measure is 0. The NULL mapping key keeps one row per quarter with
    every measure 0: it never matches a mapping, and its amounts are not
    attributed to anyone.
    """
    stacked = reduce(lambda one, two: one.unionByName(two, allowMissingColumns=True), parts)
    z = money_zero()
    return stacked.groupBy(*P, KEY, "quarter").agg(*[
        F.when(F.col(KEY).isNull(), z).otherwise(F.coalesce(_sum(n), z)).alias(n)
        for n in ("ship_giv", "move_giv", "move_niv", "garp", "outbound")])

"""Reporting periods: the days of one or more fiscal halves and their bounds.

A fact belongs to a period when its timestamp lies in the half-open range from
the first day's midnight to the midnight after the last day, and its date is a
period day (once per matching calendar row, so a day listed twice counts twice).

Every fact-derived frame carries the period columns ``fy`` and ``half`` next to
``quarter``. A single run can therefore cover several halves at once; the
refresh and backfill jobs use this to scan each fact once for many halves.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_baseline.config import HALVES

PERIOD_KEYS = ("fy", "half")


def validate_half(half: str) -> str:
    """Reject a half other than '1H' or '2H' before anything is read."""
    if half not in HALVES:
        raise ValueError(f"half must be one of {HALVES}, got {half!r}")
    return half


def period_days(calendar: DataFrame, halves: Sequence[tuple[str, str]]) -> DataFrame:
    """Calendar rows of the given (fiscal year, half) pairs: fy, half, day, quarter.

    Labels are compared as exact text. An unknown year gives no rows; a day
    listed twice in the calendar gives two rows.
    """
    for _, half in halves:
        validate_half(half)
    wanted = None
    for fy, half in halves:
        cond = (F.col("fy_year_name") == F.lit(fy)) & (F.col("fy_half_year_name") == F.lit(half))
        wanted = cond if wanted is None else wanted | cond
    return calendar.where(wanted).select(
        F.col("fy_year_name").alias("fy"),
        F.col("fy_half_year_name").alias("half"),
        F.to_date("day_date").alias("day"),
        F.col("fy_quarter_name").alias("quarter"),
    )


def period_bounds(days: DataFrame) -> DataFrame:
    """One row: midnight of the first day and the midnight after the last; NULLs if no days."""
    return days.agg(
        F.min("day").cast("timestamp_ntz").alias("start_ts"),
        F.date_add(F.max("day"), 1).cast("timestamp_ntz").alias("end_ts_excl"),
    )


@dataclass(frozen=True)
class Period:
    """Resolved period: its days, its quarters, and the (first day, day after the last) ranges to scan."""

    halves: tuple[tuple[str, str], ...]
    days: DataFrame
    ranges: tuple[tuple[datetime.date, datetime.date], ...]
    quarters: tuple[str, ...] = ()


def resolve_period(calendar: DataFrame, halves: Iterable[tuple[str, str]]) -> Period:
    """Build the period of ``halves`` and fetch the bounds of each as literals.

    The bounds are one row per half, fetched once, so that the fact filter is a
    literal range that reaches the Parquet scan (row-group skipping, partition
    pruning) and leaves out the time between halves that do not touch. The same
    query lists the period's quarter labels.
    """
    halves = tuple(halves)
    days = period_days(calendar, halves)
    found = days.groupBy(*PERIOD_KEYS).agg(
        F.min("day").alias("first"), F.max("day").alias("last"), F.collect_set("quarter").alias("quarters")).collect()
    ranges: list[tuple[datetime.date, datetime.date]] = []
    for first, last in sorted((r["first"], r["last"]) for r in found if r["first"] is not None):
        end = last + datetime.timedelta(days=1)
        if ranges and first <= ranges[-1][1]:
            ranges[-1] = (ranges[-1][0], max(end, ranges[-1][1]))
        else:
            ranges.append((first, end))
    return Period(halves=halves, days=days, ranges=tuple(ranges), quarters=tuple(sorted({q for r in found for q in r["quarters"]})))


def single_half(calendar: DataFrame, fy: str, half: str) -> Period:
    """The period of one fiscal half; the half label is validated first."""
    validate_half(half)
    return resolve_period(calendar, [(fy, half)])


def in_period(fact: DataFrame, period: Period, once: bool = False) -> DataFrame:
    """Fact rows of the period, labelled with fy, half and quarter.

    Rows are kept once per matching calendar row, or once in all with ``once``.
    The literal range filters are pushed into the scan.
    """
    inside = F.lit(False)
    for first, end in period.ranges:
        inside |= (F.col("day_date") >= F.lit(first).cast("timestamp_ntz")) & (F.col("day_date") < F.lit(end).cast("timestamp_ntz"))
    fact = fact.where(inside)
    days = period.days.dropDuplicates(["fy", "half", "day"]) if once else period.days
    return fact.join(days, F.to_date(fact["day_date"]) == days["day"]).drop("day")

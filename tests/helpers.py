"""Row comparison and small in-memory input tables for tests."""

from __future__ import annotations

import datetime
import decimal

from pyspark.sql import DataFrame, SparkSession

from sales_baseline.sources.tables import SCHEMAS, Tables


def norm(v):
    if isinstance(v, float):
        return 0.0 if v == 0 else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=_key)


def same_rows(got: list[tuple], expected: list[tuple]) -> bool:
    return sorted((tuple(norm(v) for v in r) for r in got), key=_key) == sorted(
        (tuple(norm(v) for v in r) for r in expected), key=_key)


def ts(y, m, d, hh=0, mm=0, ss=0):
    return datetime.datetime(y, m, d, hh, mm, ss)


def dec(x) -> decimal.Decimal:
    return decimal.Decimal(str(x)).quantize(decimal.Decimal("0.0001"))


def calendar_rows(fy: str = "FY2425") -> list[tuple]:
    """A calendar of one fiscal year (Jul-Jun), quarters of three months."""
    start = 2000 + int(fy[2:4])
    rows = []
    d = datetime.date(start, 7, 1)
    while d < datetime.date(start + 1, 7, 1):
        month_index = (d.month - 7) % 12
        half = "1H" if month_index < 6 else "2H"
        rows.append((datetime.datetime(d.year, d.month, d.day), fy, half, f"Q{month_index // 3 + 1}"))
        d += datetime.timedelta(days=1)
    return rows


def frame(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    schema = ", ".join(f"`{c}` {t}" for c, t in SCHEMAS[name].items())
    return spark.createDataFrame(rows, schema)


CATEGORIES = [
    (101, "Laundry"), (107, "Hair Care"), (111, "Shave Care"), (112, "Oral Care"),
    (113, "Appliances"), (114, "Oral Care"), (125, "Hair care"),
]


def bundle(spark: SparkSession, **tables: list[tuple]) -> Tables:
    """A table bundle of small made-up rows; unspecified tables are empty (calendar: FY2425)."""
    defaults = {name: [] for name in SCHEMAS}
    defaults["fiscal_calendar"] = calendar_rows()
    defaults["category_dim"] = CATEGORIES
    defaults.update(tables)
    return Tables(spark, frames={n: frame(spark, n, rows) for n, rows in defaults.items()})

"""Scalar column expressions. All are built-in Spark expressions (codegen, no Python)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sales_baseline.config import (
    DIRECT_CHANNEL,
    DIRECT_NAME_PREFIX,
    MONEY,
    WHOLESALE_CHANNEL,
    WHOLESALE_NAME_PREFIX,
)


def party_key(c: Column | str) -> Column:
    """A party key read as a 64-bit integer: '0007' equals '7'; non-integer text is NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast("long")


def blank_trimmed(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 blanks only; tabs and U+3000 stay."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trim(c)


def channel_of(name: Column) -> Column:
    """'DC' for a direct account name ('FN...'), 'WS' for a wholesale one ('WS#...'), else NULL."""
    return F.when(name.startswith(DIRECT_NAME_PREFIX), F.lit(DIRECT_CHANNEL)).when(
        name.startswith(WHOLESALE_NAME_PREFIX), F.lit(WHOLESALE_CHANNEL)
    )


def money(c: Column | str) -> Column:
    """An amount as an exact decimal wide enough for any sum of the inputs."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(MONEY)


def money_zero() -> Column:
    """The exact zero used for a measure a branch does not carry."""
    return F.lit(0).cast(MONEY)


def as_double(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Turn the exact decimal measures into double, the report's output type."""
    cols = set(columns)
    return df.select(*[F.col(c).cast("double").alias(c) if c in cols else F.col(c) for c in df.columns])


def exact_sum(c: Column | str) -> Column:
    """Sum of report measures (doubles holding 4-place decimals), exact and order-free.

    Each value is turned back into its decimal, the decimals are summed, and the
    total is turned into double once, so the result never depends on the order
    in which partitions are added.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c.cast(MONEY)).cast("double")

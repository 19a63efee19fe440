"""Keep the latest version per key.

Written as ``row_number() ... = 1`` so that Spark plans a partial
``WindowGroupLimit`` before the shuffle: each task forwards at most one row per
key, which keeps a hot key from flooding a single reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "_version_rank"


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Rows ranked first within each ``keys`` group by ``order``.

    ``order`` must be a total order over the rows that can differ (break ties on
    every kept column) so that the result never depends on input order.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)

"""Core division baseline: mapped measures plus a patch for unmapped direct accounts.

Core facts carry no category. Each mapping key is restated under its latest
core assignment, so a key assigned to n core categories counts in full in each.
Direct retail accounts that the mapping never reaches in the period are patched
from raw facts through the customer master.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_baseline.config import (
    CORE_DIRECT_FLAG,
    CORE_DIVISION,
    DIRECT_NAME_PREFIX,
    MEASURES,
    RETAIL_GROUP,
)
from sales_baseline.functions import latest_per_key, money, money_zero
from sales_baseline.operators.dimensions import latest_mapping_core, scope_categories
from sales_baseline.operators.period import PERIOD_KEYS
from sales_baseline.operators.rollup import KEY

P = list(PERIOD_KEYS)
KPI_KEYS = ("fn_code", "category_key", "category", "quarter")


def mapped_accounts(mapping: DataFrame, category: DataFrame) -> DataFrame:
    """Latest core assignment per mapping key and category, with its category name.

    Assignments whose latest version has no account code are dropped; there is
    no fallback to an older version.
    """
    cats = scope_categories(category, "core")
    latest = latest_mapping_core(mapping, category).where(F.col("fn_code").isNotNull())
    return latest.join(F.broadcast(cats), "category_key").select(
        KEY, "category_key", "category", "org5_key", "end_date", "fn_code"
    )


def mapped_account_org(mapped: DataFrame) -> DataFrame:
    """fn_code, category_key, org5_key from the latest assignment naming an organisation unit.

    Greatest end_date wins (NULL lowest); ties go to the greatest org5_key.
    Accounts without sales are included.
    """
    rows = mapped.where(F.col("org5_key").isNotNull())
    return latest_per_key(
        rows,
        ["fn_code", "category_key"],
        [F.col("end_date").desc_nulls_last(), F.col("org5_key").desc()],
    ).select("fn_code", "category_key", "org5_key")


def core_baseline_kpis(aligned: DataFrame, mapped: DataFrame) -> DataFrame:
    """Period measures by next-year account, core category and quarter.

    The aligned measures join the mapped accounts on the mapping key alone.
    ``ships_in_giv`` is the sum of shipments plus indirect sales.
    """
    rows = aligned.join(mapped.select(KEY, "fn_code", "category_key", "category"), KEY)
    return rows.groupBy(*P, *KPI_KEYS).agg(
        F.lit(CORE_DIVISION).alias("z_e"),
        money(F.sum(F.col("ship_giv") + F.col("move_giv"))).alias("ships_in_giv"),
        money(F.sum("ship_giv")).alias("ship_giv"),
        money(F.sum("move_giv")).alias("move_giv"),
        money(F.sum("move_niv")).alias("move_niv"),
        money(F.sum("garp")).alias("garp"),
        money(F.sum("outbound")).alias("outbound"),
    )


def direct_accounts(customers: DataFrame) -> DataFrame:
    """fn_code, fn_name: direct retail accounts of the core division.

    Retail customers ('RT') flagged 'Z-DC' after trimming ASCII blanks, with an
    account code and an account name starting with 'FN'. One row per distinct
    (code, name): a code carried under two names gives two rows.
    """
    return (
        customers.where(
            (F.col("parent_group") == RETAIL_GROUP)
            & (F.col("core_flag") == CORE_DIRECT_FLAG)
            & F.col("fn_code").isNotNull()
            & F.col("fn_name").startswith(DIRECT_NAME_PREFIX)
        )
        .select("fn_code", "fn_name")
        .distinct()
    )


def missing_direct_accounts(direct: DataFrame, baseline: DataFrame,
                            periods: Sequence[tuple[str, str]]) -> DataFrame:
    """fy, half, fn_code, fn_name: direct accounts with no baseline row in the period.

    One baseline row in any category or quarter disables the patch for the
    whole account. ``periods`` lists the (fy, half) pairs being computed; each
    direct account is checked once per pair.
    """
    candidates = direct.withColumn(
        "_p", F.explode(F.array(*[F.struct(F.lit(fy).alias("fy"), F.lit(h).alias("half"))
                                  for fy, h in periods]))
    ).select(F.col("_p.fy").alias("fy"), F.col("_p.half").alias("half"), "fn_code", "fn_name")
    seen = baseline.select(*P, "fn_code").distinct()
    return candidates.join(seen, [*P, "fn_code"], "left_anti")


def _patch(direct_sales: DataFrame, missing: DataFrame, measures: dict[str, F.Column]) -> DataFrame:
    rows = direct_sales.join(missing.select(*P, "fn_code"), [*P, "fn_code"])
    return rows.groupBy(*P, *KPI_KEYS).agg(
        F.lit(CORE_DIVISION).alias("z_e"), *[c.alias(n) for n, c in measures.items()]
    )


def core_ship_patch(direct_sales: DataFrame, missing: DataFrame) -> DataFrame:
    """Shipments received directly by customers of missing direct accounts.

    ``direct_sales`` are sums of core shipments by the receiver's account; group
    and flags of the receiver are not rechecked. A code with n names counts n times.
    """
    z = money_zero()
    gross = money(F.sum("gross"))
    return _patch(direct_sales, missing, {
        "ships_in_giv": gross, "ship_giv": gross, "move_giv": z, "move_niv": z,
        "garp": z, "outbound": z,
    })


def core_move_patch(direct_sales: DataFrame, missing: DataFrame) -> DataFrame:
    """Indirect sales bought by customers of missing direct accounts (customer by cust_key)."""
    z = money_zero()
    gross = money(F.sum("gross"))
    return _patch(direct_sales, missing, {
        "ships_in_giv": gross, "ship_giv": z, "move_giv": gross, "move_niv": money(F.sum("net")),
        "garp": z, "outbound": z,
    })


def core_patched_kpis(baseline: DataFrame, ship_patch: DataFrame, move_patch: DataFrame) -> DataFrame:
    """Baseline and both patches stacked and summed per account, category and quarter.

    Sums skip NULLs; a measure is NULL only if every stacked value is NULL.
    """
    cols = [*P, *KPI_KEYS, "z_e", *MEASURES]
    stacked = baseline.select(*cols).unionByName(ship_patch.select(*cols)).unionByName(
        move_patch.select(*cols)
    )
    return stacked.groupBy(*P, *KPI_KEYS, "z_e").agg(*[money(F.sum(m)).alias(m) for m in MEASURES])

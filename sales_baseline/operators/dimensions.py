"""Dimension preparation: category scopes, products, latest versions, conformed masters.

Versioned inputs (mapping, organisation units) are resolved to their latest row
with a window top-1 and a complete tie-break, so results never depend on input
order. Conformed masters read party keys as 64-bit integers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_baseline.config import SCOPES
from sales_baseline.functions import blank_trimmed, latest_per_key, party_key


def category_scopes(category: DataFrame, scopes: dict[str, Sequence[str]] = SCOPES) -> DataFrame:
    """scope, category_key, category: every category whose name is one of a scope's names.

    Names match as exact text; a name held by two keys yields two rows.
    """
    wanted = None
    for scope, names in scopes.items():
        cond = F.col("category_name").isin(list(names))
        tag = F.when(cond, F.lit(scope))
        wanted = F.array(tag) if wanted is None else F.concat(wanted, F.array(tag))
    return (
        category.select("category_key", "category_name", F.explode(wanted).alias("scope"))
        .where(F.col("scope").isNotNull())
        .select("scope", "category_key", F.col("category_name").alias("category"))
    )


def scope_categories(category: DataFrame, scope: str, names: Sequence[str] | None = None) -> DataFrame:
    """category_key, category of one scope, optionally narrowed to some of its names."""
    names = list(names if names is not None else SCOPES[scope])
    return category.where(F.col("category_name").isin(names)).select(
        "category_key", F.col("category_name").alias("category")
    )


def product_categories(product: DataFrame, category: DataFrame) -> DataFrame:
    """scope, prod_key, category_key, category, overlap_code for products of each scope.

    A product joins a scoped category when its category name equals the
    category's name exactly; a NULL name matches nothing.
    """
    scoped = category_scopes(category)
    return product.join(
        F.broadcast(scoped), product["jp_category_name"] == scoped["category"]
    ).select(
        "scope",
        "prod_key",
        "category_key",
        "category",
        F.col("jp_pg_item_status_code").alias("overlap_code"),
    )


def scoped_products(
    product: DataFrame, category: DataFrame, scope: str, names: Sequence[str] | None = None
) -> DataFrame:
    """prod_key, category_key, category, overlap_code of one scope (optionally some names)."""
    cats = scope_categories(category, scope, names)
    return product.join(F.broadcast(cats), product["jp_category_name"] == cats["category"]).select(
        "prod_key", "category_key", "category", F.col("jp_pg_item_status_code").alias("overlap_code")
    )


def mapping_columns(mapping: DataFrame) -> DataFrame:
    return mapping.select(
        "customer_org_mapping_key",
        F.col("Category_key").alias("category_key"),
        "org5_key",
        "end_date",
        F.col("FN_Code").alias("fn_code"),
        F.col("FN_Name").alias("fn_name"),
    )


def mapping_version_order() -> list:
    """Latest first: greatest end_date, then (org5_key, fn_code, fn_name); NULLs lowest."""
    return [
        F.col("end_date").desc_nulls_last(),
        F.col("org5_key").desc_nulls_last(),
        F.col("fn_code").desc_nulls_last(),
        F.col("fn_name").desc_nulls_last(),
    ]


def latest_mapping(mapping: DataFrame, category_keys: DataFrame | None = None) -> DataFrame:
    """Latest assignment per (mapping key, category).

    Greatest end_date wins, NULL lowest; ties go to the greatest
    (org5_key, fn_code, fn_name), NULL lowest. The chosen row is kept even when
    its code is NULL. With ``category_keys`` only those categories take part.
    """
    rows = mapping_columns(mapping)
    if category_keys is not None:
        rows = rows.join(F.broadcast(category_keys.select("category_key")), "category_key", "left_semi")
    return latest_per_key(
        rows, ["customer_org_mapping_key", "category_key"], mapping_version_order()
    ).select("customer_org_mapping_key", "category_key", "org5_key", "end_date", "fn_code", "fn_name")


def latest_mapping_core(mapping: DataFrame, category: DataFrame) -> DataFrame:
    """Latest assignment per mapping key and core category."""
    return latest_mapping(mapping, scope_categories(category, "core"))


def latest_account_name(mapping: DataFrame) -> DataFrame:
    """fn_code, fn_name: the name on the latest dated row naming the account, any category.

    Only rows with code, name and end_date all present count; ties on end_date
    go to the greatest name as exact text.
    """
    rows = mapping_columns(mapping).where(
        F.col("fn_code").isNotNull() & F.col("fn_name").isNotNull() & F.col("end_date").isNotNull()
    )
    return latest_per_key(
        rows, ["fn_code"], [F.col("end_date").desc(), F.col("fn_name").desc()]
    ).select("fn_code", "fn_name")


def latest_org(org: DataFrame) -> DataFrame:
    """org5_key, org2..org5: current names of each lowest-level organisation unit.

    Rows with a NULL key or validity are ignored; the greatest validity wins and
    ties go to the greatest (org2, org3, org4, org5) names, NULL lowest.
    """
    rows = org.where(F.col("org5_key").isNotNull() & F.col("validity_end_period_key").isNotNull())
    order = [F.col("validity_end_period_key").desc()] + [
        F.col(f"org{i}_name").desc_nulls_last() for i in (2, 3, 4, 5)
    ]
    return latest_per_key(rows, ["org5_key"], order).select(
        "org5_key", *[F.col(f"org{i}_name").alias(f"org{i}") for i in (2, 3, 4, 5)]
    )


def conformed_customers(customer: DataFrame) -> DataFrame:
    """Customer master with an integer key, next-year account and three division flags.

    The core flag has its ASCII blanks trimmed; every other value is unchanged.
    """
    return customer.select(
        party_key("cust_key").alias("cust_key"),
        F.col("jp_cust_parent_group_name").alias("parent_group"),
        F.col("jp_local_fn_code_2").alias("fn_code"),
        F.col("jp_local_fn_name_2").alias("fn_name"),
        blank_trimmed("jp_local_zakka_dc_nc_2").alias("core_flag"),
        F.col("jp_local_gillette_dc_nc_2").alias("grooming_flag"),
        F.col("jp_local_electro_direct_call_2").alias("electro_flag"),
    )


def conformed_warehouses(warehouse: DataFrame) -> DataFrame:
    """Warehouse master with an integer key, group, next-year account and grooming flag."""
    return warehouse.select(
        party_key("cust_key").alias("whkey"),
        F.col("jp_cust_parent_group_name").alias("wh_group"),
        F.col("jp_local_fn_code_2").alias("fn_code"),
        F.col("jp_local_fn_name_2").alias("fn_name"),
        F.col("jp_local_gillette_dc_nc_2").alias("grooming_flag"),
    )


def conformed_sites(site: DataFrame) -> DataFrame:
    """site_key, owner_key: ship-to site and the integer key of the party owning it."""
    return site.select("site_key", party_key("own_party_key").alias("owner_key"))

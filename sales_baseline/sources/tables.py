"""Declared input schemas and a lazy bundle of the twelve input tables.

Each input is read from ``<root>/<name>.parquet`` (or a catalog table), its
columns are checked against the declaration up front, and the declared columns
are selected with their declared types. Column pruning and filter pushdown still
reach the scan because the selection is a plain projection.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


FACT_TABLES = ("ship_facts", "move_facts", "garp_facts", "outbound_facts")

# Tables that newly opened accounts add rows to, each from a table named new_...
NEW_ACCOUNT_TABLES = ("customer_dim", "giv_mapping", "ship_facts", "move_facts")

# Declared columns and Spark SQL types of every input table.
SCHEMAS: dict[str, dict[str, str]] = {
    "ship_facts": {
        "line_id": "bigint",
        "day_date": "timestamp_ntz",
        "customer_org_mapping_key": "bigint",
        "prod_key": "bigint",
        "whkey": "string",
        "ship_to_site_key": "bigint",
        "gross_transact_amt": "decimal(18,4)",
        "load_ts": "timestamp_ntz",
    },
    "move_facts": {
        "line_id": "bigint",
        "day_date": "timestamp_ntz",
        "customer_org_mapping_key": "bigint",
        "prod_key": "bigint",
        "cust_key": "string",
        "whkey": "string",
        "ship_to_site_key": "bigint",
        "gross_transact_amt": "decimal(18,4)",
        "net_transact_amt": "decimal(18,4)",
        "load_ts": "timestamp_ntz",
    },
    "garp_facts": {
        "line_id": "bigint",
        "day_date": "timestamp_ntz",
        "customer_org_mapping_key": "bigint",
        "sl_category_key": "bigint",
        "garp_value": "decimal(18,4)",
        "load_ts": "timestamp_ntz",
    },
    "outbound_facts": {
        "line_id": "bigint",
        "day_date": "timestamp_ntz",
        "customer_org_mapping_key": "bigint",
        "sl_category_key": "bigint",
        "giv_outbound": "decimal(18,4)",
        "load_ts": "timestamp_ntz",
    },
    "fiscal_calendar": {
        "day_date": "timestamp_ntz",
        "fy_year_name": "string",
        "fy_half_year_name": "string",
        "fy_quarter_name": "string",
    },
    "category_dim": {"category_key": "bigint", "category_name": "string"},
    "product_dim": {
        "prod_key": "bigint",
        "jp_category_name": "string",
        "jp_pg_item_status_code": "string",
    },
    "customer_dim": {
        "cust_key": "string",
        "jp_cust_parent_group_name": "string",
        "jp_local_fn_code_2": "string",
        "jp_local_fn_name_2": "string",
        "jp_local_zakka_dc_nc_2": "string",
        "jp_local_gillette_dc_nc_2": "string",
        "jp_local_electro_direct_call_2": "string",
    },
    "warehouse_dim": {
        "cust_key": "string",
        "jp_cust_parent_group_name": "string",
        "jp_local_fn_code_2": "string",
        "jp_local_fn_name_2": "string",
        "jp_local_gillette_dc_nc_2": "string",
    },
    "site_dim": {"site_key": "bigint", "own_party_key": "string"},
    "giv_mapping": {
        "customer_org_mapping_key": "bigint",
        "Category_key": "bigint",
        "org5_key": "bigint",
        "end_date": "date",
        "FN_Code": "string",
        "FN_Name": "string",
    },
    "org_units": {
        "org5_key": "bigint",
        "org2_name": "string",
        "org3_name": "string",
        "org4_name": "string",
        "org5_name": "string",
        "validity_end_period_key": "int",
    },
}

# The amount column of each fact, as the data-quality reports sum it.
FACT_AMOUNT = {
    "ship_facts": "gross_transact_amt",
    "move_facts": "gross_transact_amt",
    "garp_facts": "garp_value",
    "outbound_facts": "giv_outbound",
}

# The inputs each report reads.
COMBINED_REPORT_INPUTS = (
    "ship_facts",
    "move_facts",
    "garp_facts",
    "outbound_facts",
    "fiscal_calendar",
    "category_dim",
    "product_dim",
    "customer_dim",
    "warehouse_dim",
    "giv_mapping",
    "org_units",
)
ELECTRO_REPORT_INPUTS = COMBINED_REPORT_INPUTS + ("site_dim",)


class MissingColumnsError(ValueError):
    """An input table lacks a declared column."""


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check ``df`` against the declared schema of ``name`` and select it typed.

    Column names are matched case-insensitively, as Spark resolves them; a
    missing column raises :class:`MissingColumnsError` before any data is read.
    """
    declared = SCHEMAS[name]
    present = {c.lower(): c for c in df.columns}
    missing = [c for c in declared if c.lower() not in present]
    if missing:
        raise MissingColumnsError(f"{name} lacks declared columns: {', '.join(missing)}")
    return df.select(
        *[F.col(f"`{present[c.lower()]}`").cast(t).alias(c) for c, t in declared.items()]
    )


def read_table(spark: SparkSession, root: str, name: str, like: str | None = None) -> DataFrame:
    """Read one input from ``root``: a folder of ``<name>.parquet`` files or a catalog database.

    ``root`` may be a path (local, HDFS, object store) or ``catalog:<database>``.
    ``like`` names the table whose columns it has, if that is another one.
    """
    if root.startswith("catalog:"):
        df = spark.table(f"{root[len('catalog:'):]}.{name}")
    else:
        df = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
    return conform(df, like or name)


class Tables:
    """Lazy bundle of the input tables under one root.

    Tables are read on first use; ``frames`` lets tests pass DataFrames built in
    memory instead.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, frames: dict | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}
        for name, df in (frames or {}).items():
            self._frames[name] = conform(df, name)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"no table {name} in this bundle")
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self[name]
        raise AttributeError(name)

    def with_new_accounts(self) -> Tables:
        """These tables with the rows that lately opened accounts add to them from deliveries of their own."""
        frames = {name: self[name] for name in SCHEMAS}
        for name in NEW_ACCOUNT_TABLES:
            frames[name] = frames[name].unionByName(read_table(self.spark, self.root, f"new_{name}", name))
        return Tables(self.spark, frames=frames)

    def require(self, names: Iterable[str]) -> Tables:
        """Resolve ``names`` now so that a missing table or column fails early.

        The tables' file listings and footers are read concurrently.
        """
        todo = [n for n in names if n not in self._frames]
        if self.root is not None and todo:
            with ThreadPoolExecutor(max_workers=min(8, len(todo))) as pool:
                frames = list(pool.map(lambda n: read_table(self.spark, self.root, n), todo))
            self._frames.update(zip(todo, frames))
        for name in names:
            self[name]
        return self

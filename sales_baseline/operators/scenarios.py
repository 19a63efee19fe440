"""Attribution scenarios: rules that credit a sale to a customer or wholesaler account.

Each scenario restricts one fact (shipments or indirect sales) to products of
some categories, finds the customer through a party key or the ship-to site,
optionally tests the selling warehouse, and credits the sale to the customer's
or the warehouse's next-year account. The nine scenarios of the grooming and
electro divisions are values of one :class:`Scenario` type, so the crediting
joins and the check for uncredited sales come from the same definitions.

Sales meet the products and accounts of a scenario first and are summed after that.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sales_baseline.config import (
    CORE_DIVISION,
    DIRECT_CHANNEL,
    ELECTRO_CATEGORIES,
    ELECTRO_DIRECT_FLAG,
    ELECTRO_DIVISION,
    ELECTRO_NONCALL_FLAG,
    ELECTRO_WAREHOUSE_GROUP,
    GROOMING_CATEGORIES,
    GROOMING_DIRECT_FLAG,
    GROOMING_NONCALL_FLAG,
    OVERLAP_CODES,
    RETAIL_GROUP,
    WHOLESALE_CHANNEL,
)
from sales_baseline.functions import latest_per_key, money, money_zero
from sales_baseline.operators.baseline import direct_accounts
from sales_baseline.operators.dimensions import (
    conformed_customers,
    conformed_sites,
    conformed_warehouses,
    latest_org,
    mapping_columns,
    mapping_version_order,
    product_categories,
    scoped_products,
)
from sales_baseline.operators.period import PERIOD_KEYS
from sales_baseline.operators.rollup import KEY, PeriodSales, sums_of
from sales_baseline.sources.tables import Tables

P = list(PERIOD_KEYS)
ROW_KEYS = (KEY, "category_key", "category", "quarter", "fn_code")


@dataclass(frozen=True)
class Scenario:
    """One attribution rule.

    ``overlap``: 'any' product, 'only' overlap products, or 'exclude' them (a
    NULL status code is not an overlap). ``customer_via``: the party key naming
    the customer ('whkey', 'cust_key') or 'site' for the owner of the ship-to
    site. ``warehouse``: None when the selling warehouse is not consulted,
    'electro' when its group must be 'WS Electro', 'not_electro' when its group
    must be present and different (a NULL group passes neither test).
    """

    code: str
    name: str
    fact: str
    scope: str
    categories: tuple[str, ...]
    overlap: str
    customer_via: str
    customer_flag: str
    customer_flag_value: str
    warehouse: str | None
    warehouse_flag_value: str | None
    credit: str
    require_account: bool
    channel: str
    division: str


SHAVE = ("Shave Care",)
SHARED = ("Oral Care", "Appliances")

GROOMING_SCENARIOS = (
    Scenario("G1", "shave_direct_ship", "ship", "grooming", SHAVE, "any", "whkey",
             "grooming_flag", GROOMING_DIRECT_FLAG, None, None, "customer", False,
             DIRECT_CHANNEL, CORE_DIVISION),
    Scenario("G2", "shave_direct_move", "move", "grooming", SHAVE, "any", "cust_key",
             "grooming_flag", GROOMING_DIRECT_FLAG, None, None, "customer", False,
             DIRECT_CHANNEL, CORE_DIVISION),
    Scenario("G3", "shared_direct_move", "move", "grooming", SHARED, "any", "cust_key",
             "grooming_flag", GROOMING_DIRECT_FLAG, "not_electro", None, "customer", False,
             DIRECT_CHANNEL, CORE_DIVISION),
    Scenario("G4", "shared_direct_ship", "ship", "grooming", SHARED, "only", "whkey",
             "grooming_flag", GROOMING_DIRECT_FLAG, None, None, "customer", False,
             DIRECT_CHANNEL, CORE_DIVISION),
    Scenario("G5", "grooming_wholesale_move", "move", "grooming", GROOMING_CATEGORIES, "any",
             "cust_key", "grooming_flag", GROOMING_NONCALL_FLAG, "not_electro",
             GROOMING_DIRECT_FLAG, "warehouse", False, WHOLESALE_CHANNEL, CORE_DIVISION),
)

ELECTRO_SCENARIOS = (
    Scenario("E1", "electro_direct_move", "move", "electro", ELECTRO_CATEGORIES, "exclude", "site",
             "electro_flag", ELECTRO_DIRECT_FLAG, "electro", None, "customer", True,
             DIRECT_CHANNEL, ELECTRO_DIVISION),
    Scenario("E2", "electro_direct_ship", "ship", "electro", ELECTRO_CATEGORIES, "exclude", "site",
             "electro_flag", ELECTRO_DIRECT_FLAG, None, None, "customer", True,
             DIRECT_CHANNEL, ELECTRO_DIVISION),
    Scenario("E3", "electro_wholesale_ship", "ship", "electro", ELECTRO_CATEGORIES, "exclude",
             "site", "electro_flag", ELECTRO_NONCALL_FLAG, "electro", None, "warehouse", True,
             WHOLESALE_CHANNEL, ELECTRO_DIVISION),
    Scenario("E4", "electro_wholesale_move", "move", "electro", ELECTRO_CATEGORIES, "exclude",
             "site", "electro_flag", ELECTRO_NONCALL_FLAG, "electro", None, "warehouse", True,
             WHOLESALE_CHANNEL, ELECTRO_DIVISION),
)

SCENARIOS = {s.name: s for s in GROOMING_SCENARIOS + ELECTRO_SCENARIOS}


def overlap_test(s: Scenario, code: Column) -> Column:
    """The product status condition of a scenario (three-valued: NULL fails 'only')."""
    if s.overlap == "only":
        return code.isin(list(OVERLAP_CODES))
    if s.overlap == "exclude":
        return code.isNull() | ~code.isin(list(OVERLAP_CODES))
    return F.lit(True)


def warehouse_test(s: Scenario, group: Column, flag: Column, code: Column) -> Column:
    """The warehouse condition of a scenario; NULL group fails both group tests."""
    if s.warehouse == "electro":
        cond = group == ELECTRO_WAREHOUSE_GROUP
    elif s.warehouse == "not_electro":
        cond = group != ELECTRO_WAREHOUSE_GROUP
    else:
        return F.lit(True)
    if s.warehouse_flag_value is not None:
        cond = cond & (flag == s.warehouse_flag_value)
    if s.require_account and s.credit == "warehouse":
        cond = cond & code.isNotNull()
    return cond


def customer_test(s: Scenario, group: Column, flag: Column, code: Column) -> Column:
    """The customer condition of a scenario: retail group, division flag, account if required."""
    cond = (group == RETAIL_GROUP) & (flag == s.customer_flag_value)
    if s.require_account and s.credit == "customer":
        cond = cond & code.isNotNull()
    return cond


class Dimensions:
    """Conformed masters of one input bundle."""

    def __init__(self, tables: Tables):
        self.tables = tables
        self.customers = conformed_customers(tables.customer_dim)
        self.warehouses = conformed_warehouses(tables.warehouse_dim)
        self.orgs = latest_org(tables.org_units)
        self._sites = None

    @property
    def sites(self) -> DataFrame:
        if self._sites is None:
            self._sites = conformed_sites(self.tables.site_dim)
        return self._sites

    def products(self, scope: str, names: Sequence[str] | None = None) -> DataFrame:
        """Products of a scope (optionally of some category names)."""
        full = scoped_products(self.tables.product_dim, self.tables.category_dim, scope)
        return full if names is None else full.where(F.col("category").isin(list(names)))


#: Rules besides the scenarios: every sale by mapping key, and core products sold to direct accounts.
EVERY_SALE, DIRECT_SALE = "core", "patch"
_ENTRY = {"scope": "string", "category_key": "bigint", "category": "string", "overlap_code": "string"}


def look_up(rows: DataFrame, table: DataFrame, key: str, concerned: Column, how: str) -> DataFrame:
    """Join ``table`` on ``key`` to the ``concerned`` rows; the others pass once and unchanged.

    Those look up their ``_spread``, which no table row answers to, so they stay
    spread over all tasks. ``how`` says whether they exist at all ('left') or not ('inner').
    Concerned rows without a match drop out.
    """
    found = table.withColumn("_found", F.lit(True)).withColumn("_concerned", F.lit(True))
    rows = rows.withColumn("_concerned", F.coalesce(concerned, F.lit(False)))
    rows = rows.withColumn(key, F.when(F.col("_concerned"), F.col(key)).otherwise(F.col("_spread")))
    joined = rows.join(found, [key, "_concerned"], how)
    return joined.where(F.col("_found") | ~F.col("_concerned")).drop("_found", "_concerned")


def routed_sales(sales: PeriodSales, dims: Dimensions, fact: str, scenarios: Sequence[Scenario], core: bool = False) -> DataFrame:
    """What each rule credits from one fact, which is read once for all rules.

    fy, half, ``rule``, mapping key, category_key, category, quarter, fn_code, the
    greatest fn_name, and the sums ``gross`` and ``net``. A sale goes to every
    scenario whose conditions it meets, once per matching product and party row,
    and is credited to that scenario's customer or warehouse. With ``core``, rule
    'core' takes every sale once, by mapping key and quarter alone, and rule
    'patch' takes core products sold to customers of direct accounts, by account,
    category and quarter. If ``sales`` mark a part, its own name and sums follow.
    """
    mine = [s for s in scenarios if s.fact == fact]
    how, buyer = ("left" if core else "inner"), ("whkey" if fact == "ship" else "cust_key")
    via = {s.scope: s.customer_via for s in mine} | ({"core": buyer} if core else {})
    products = product_categories(dims.tables.product_dim, dims.tables.category_dim).where(F.col("scope").isin(sorted(via)))
    products = products.groupBy("prod_key").agg(F.collect_list(F.struct(*_ENTRY)).alias("entries"))
    entries = F.col("entries")
    if core:
        once = F.struct(*[F.lit("all" if n == "scope" else None).cast(t).alias(n) for n, t in _ENTRY.items()])
        entries = F.concat(F.array(once), F.coalesce(entries, F.array().cast(f"array<struct<{','.join(map(':'.join, _ENTRY.items()))}>>")))
    lines = sales.ship.withColumn("net", money_zero()) if fact == "ship" else sales.move
    # A short number in place of the keys it comes from: every look-up may move all rows, so they carry only what is still needed.
    lines = lines.withColumn("_spread", F.xxhash64(KEY, "prod_key", "ship_to_site_key", "gross") % 10_000)
    rows = lines.join(products, "prod_key", how).withColumn("entry", F.explode(entries)).select("*", "entry.*").drop("entry", "entries")
    if core:
        rows = rows.withColumns({key: F.when(F.col("scope") != "all", F.col(key)) for key in {buyer, "whkey", "ship_to_site_key"}})
    rows = rows.withColumn("_customer", F.col(buyer))
    if by_site := [scope for scope, key in via.items() if key == "site"]:
        concerned = F.col("scope").isin(by_site)
        sites = dims.sites.select(F.col("site_key").alias("_site"), F.col("owner_key").alias("_owner"))
        rows = look_up(rows.withColumn("_site", F.col("ship_to_site_key")), sites, "_site", concerned, how)
        rows = rows.withColumn("_customer", F.when(concerned, F.col("_owner")).otherwise(F.col("_customer")))

    c = dims.customers
    tests = {s.code: F.coalesce(customer_test(s, c["parent_group"], c[s.customer_flag], c["fn_code"]), F.lit(False)) for s in mine}
    customers = c.select(F.col("cust_key").alias("_customer"), F.col("fn_code").alias("customer_code"), F.col("fn_name").alias("customer_name"),
                         *[test.alias(f"_cust_{code}") for code, test in tests.items()])
    if core:
        direct = direct_accounts(c).select(F.col("fn_code").alias("customer_code"), F.lit(True).alias("_direct")).distinct()
        customers = customers.join(direct, "customer_code", "left").withColumn("_direct", F.coalesce("_direct", F.lit(False)))
    passed = [F.col(name) for name in customers.columns if name.startswith(("_cust_", "_direct"))]
    rows = look_up(rows, customers.where(reduce(or_, passed)), "_customer", F.col("scope") != "all", how)

    rules = [F.when((F.col("scope") == s.scope) & F.col("category").isin(list(s.categories)) & overlap_test(s, F.col("overlap_code"))
                    & F.col(f"_cust_{s.code}"), F.lit(s.code)) for s in mine]
    if core:
        rules += [F.when(F.col("scope") == "all", F.lit(EVERY_SALE)), F.when((F.col("scope") == "core") & F.col("_direct"), F.lit(DIRECT_SALE))]
    rows = rows.withColumn("rule", F.explode(F.array_compact(F.array(*rules))))

    code, name = F.col("customer_code"), F.col("customer_name")
    if consulting := [s for s in mine if s.warehouse is not None]:
        w = dims.warehouses
        passes = F.array_compact(F.array(*[F.when(warehouse_test(s, w["wh_group"], w["grooming_flag"], w["fn_code"]), F.lit(s.code)) for s in consulting]))
        warehouses = w.select("whkey", F.col("fn_code").alias("warehouse_code"), F.col("fn_name").alias("warehouse_name"), passes.alias("_passes"))
        concerned = F.col("rule").isin([s.code for s in consulting])
        rows = look_up(rows, warehouses, "whkey", concerned, "left").where(~concerned | F.array_contains("_passes", F.col("rule")))
        credited = F.col("rule").isin([s.code for s in consulting if s.credit == "warehouse"])
        code, name = F.when(credited, F.col("warehouse_code")).otherwise(code), F.when(credited, F.col("warehouse_name")).otherwise(name)
    key = F.when(F.col("rule") != DIRECT_SALE, F.col(KEY))
    measures = {"fn_name": (F.max, name)} | {n: (lambda value: money(F.sum(value)), F.col(n)) for n in ("gross", "net")}
    return rows.groupBy(*P, "rule", key.alias(KEY), "category_key", "category", "quarter", code.alias("fn_code")).agg(
        *sums_of(measures, sales.part is not None))


def scenario_rows(routed: dict[str, DataFrame], scenarios: Sequence[Scenario]) -> DataFrame:
    """All rows of ``scenarios`` stacked without merging, labelled by scenario code.

    ``routed`` holds the routed sales of each fact. One row per (mapping key,
    category_key, quarter, credited fn_code). Ship scenarios fill ship_giv, move
    scenarios move_giv and move_niv; the others are 0.
    """
    z, parts = money_zero(), []
    for s in scenarios:
        rows = routed[s.fact].where(F.col("rule") == s.code)
        if s.require_account:
            rows = rows.where(F.col("fn_code").isNotNull())
        ship = s.fact == "ship"
        parts.append(rows.select(
            *P, F.col("rule").alias("scenario"), *ROW_KEYS[:4], "fn_code", "fn_name", F.lit(s.channel).alias("dc_ws"), F.lit(s.division).alias("z_e"),
            (F.col("gross") if ship else z).alias("ship_giv"), (z if ship else F.col("gross")).alias("move_giv"), (z if ship else F.col("net")).alias("move_niv")))
    return reduce(DataFrame.unionByName, parts)


def attribute(sales: PeriodSales, dims: Dimensions, s: Scenario) -> DataFrame:
    """Rows of one scenario: fy, half, mapping key, category, quarter, credited account, measures."""
    return scenario_rows({s.fact: routed_sales(sales, dims, s.fact, [s])}, [s]).drop("scenario")


def scenario_measures(rows: DataFrame, side: DataFrame) -> DataFrame:
    """Scenario rows with side measures attached, summed by account, channel, category, quarter.

    garp and outbound join every scenario row on (mapping key, category,
    quarter), 0 when absent: a key with a ship and a move row gets them twice,
    and side measures of keys without scenario rows are lost. ``ships_in_giv``
    sums ship_giv + move_giv per row, so a row with a NULL term adds nothing.
    """
    joined = rows.join(side, [*P, KEY, "category_key", "quarter"], "left")
    z = money_zero()
    return joined.groupBy(*P, "fn_code", "dc_ws", "category_key", "category", "z_e", "quarter").agg(
        F.max("fn_name").alias("fn_name"),
        money(F.sum(F.col("ship_giv") + F.col("move_giv"))).alias("ships_in_giv"),
        money(F.sum("ship_giv")).alias("ship_giv"),
        money(F.sum("move_giv")).alias("move_giv"),
        money(F.sum("move_niv")).alias("move_niv"),
        money(F.sum(F.coalesce(F.col("garp"), z))).alias("garp"),
        money(F.sum(F.coalesce(F.col("outbound"), z))).alias("outbound"),
    )


def scenario_account_org(rows: DataFrame, mapping: DataFrame) -> DataFrame:
    """fy, half, fn_code, category_key, org5_key among mapping keys that carry scenario rows.

    Each distinct (account, category, mapping key) of the rows takes the latest
    assignment of that key and category; candidates without one or without an
    organisation drop out. Greatest end_date wins (NULL last), ties go to the
    greatest org5_key. A NULL account is a group of its own.
    """
    candidates = rows.select(*P, "fn_code", "category_key", KEY).distinct()
    pairs = candidates.select(KEY, "category_key").distinct()
    versions = mapping_columns(mapping).join(pairs, [KEY, "category_key"], "left_semi")
    latest = latest_per_key(versions, [KEY, "category_key"], mapping_version_order()).select(
        KEY, "category_key", "org5_key", "end_date"
    )
    chosen = candidates.join(latest, [KEY, "category_key"]).where(F.col("org5_key").isNotNull())
    return latest_per_key(
        chosen,
        [*P, "fn_code", "category_key"],
        [F.col("end_date").desc_nulls_last(), F.col("org5_key").desc()],
    ).select(*P, "fn_code", "category_key", "org5_key")


def _party_flags(dims: Dimensions, scenarios: Sequence[Scenario]) -> tuple[DataFrame, DataFrame]:
    """Per integer party key, whether a customer / warehouse meets each scenario's test."""
    c = dims.customers
    cust = c.groupBy(F.col("cust_key").alias("_party")).agg(*[
        F.max(F.coalesce(customer_test(s, c["parent_group"], c[s.customer_flag], c["fn_code"]),
                         F.lit(False))).alias(f"cust_{s.code}")
        for s in scenarios
    ])
    w = dims.warehouses
    wh = w.groupBy(F.col("whkey").alias("_wh")).agg(*[
        F.max(F.coalesce(warehouse_test(s, w["wh_group"], w["grooming_flag"], w["fn_code"]),
                         F.lit(False))).alias(f"wh_{s.code}")
        for s in scenarios if s.warehouse is not None
    ] or [F.lit(True).alias("_unused")])
    return cust, wh


def unattributed_sales(sales: PeriodSales, dims: Dimensions, scope: str,
                       scenarios: Sequence[Scenario]) -> DataFrame:
    """fy, half, fact, category_key, category, quarter, row_count, gross of uncredited sales.

    Each fact row of the period counts once per scope category of its product;
    such a pair is credited when it meets every condition of one scenario of
    its fact. Party attributes are reduced to one row per key first, so the
    checks never multiply rows.
    """
    cust, wh = _party_flags(dims, scenarios)
    products = dims.products(scope)
    out = None
    for fact in ("ship", "move"):
        rows = (sales.ship if fact == "ship" else sales.move).join(products, "prod_key")
        mine = [s for s in scenarios if s.fact == fact]
        vias = {s.customer_via for s in mine}
        for via in vias:
            if via == "site":
                sites = dims.sites.select(
                    F.col("site_key").alias("ship_to_site_key"), F.col("owner_key").alias("_party")
                )
                owner = sites.join(cust, "_party").drop("_party")
                owner = owner.select("ship_to_site_key", *[
                    F.col(c).alias(f"{c}_{via}") for c in owner.columns if c != "ship_to_site_key"
                ])
                rows = rows.join(owner, "ship_to_site_key", "left")
            else:
                keyed = cust.select(F.col("_party").alias(via), *[
                    F.col(c).alias(f"{c}_{via}") for c in cust.columns if c != "_party"
                ])
                rows = rows.join(keyed, via, "left")
        if any(s.warehouse is not None for s in mine):
            rows = rows.join(wh.withColumnRenamed("_wh", "whkey"), "whkey", "left")
        credited = F.lit(False)
        for s in mine:
            cond = F.col("category").isin(list(s.categories)) & overlap_test(s, F.col("overlap_code"))
            cond = cond & F.coalesce(F.col(f"cust_{s.code}_{s.customer_via}"), F.lit(False))
            if s.warehouse is not None:
                cond = cond & F.coalesce(F.col(f"wh_{s.code}"), F.lit(False))
            credited = credited | cond
        part = rows.where(~credited).groupBy(*P, "category_key", "category", "quarter").agg(
            F.sum("rows").alias("row_count"), money(F.sum("gross")).alias("gross")
        ).withColumn("fact", F.lit(fact))
        out = part if out is None else out.unionByName(part)
    return out.select(*P, "fact", "category_key", "category", "quarter", "row_count", "gross")

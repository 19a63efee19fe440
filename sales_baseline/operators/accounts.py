"""Which account a sale counts for: once under its own category, by each scenario, and by two sources.

Sales lines are summed by the keys that a rule looks at before any party or
account is looked up, so a retail chain's many lines become few rows first.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sales_baseline.config import MEASURES
from sales_baseline.functions import money, money_zero
from sales_baseline.operators.baseline import core_baseline_kpis
from sales_baseline.operators.dimensions import latest_mapping, scope_categories
from sales_baseline.operators.rollup import KEY, PeriodSales, aligned_quarter_measures
from sales_baseline.operators.scenarios import Dimensions, P, Scenario, customer_test, overlap_test, warehouse_test

PARTY = "struct<code:string,rules:array<string>>"


def single_count_baseline(sales: PeriodSales, dims: Dimensions, mapped: DataFrame) -> DataFrame:
    """Core measures with each sale under its own category only, and ships-in as the core baseline reports it.

    The account is the one that the sale's mapping key has for that category,
    NULL if none. A fact is read once: every line adds to its mapping key, and
    again to each core category of its product.
    """
    keys = (*P, KEY, "quarter")
    own = dims.products("core").groupBy("prod_key").agg(F.collect_list("category_key").alias("own"))
    nothing = F.array(F.lit(None).cast("bigint"))
    parts = []
    for lines, measures in ((sales.ship, {"ship_giv": "gross"}), (sales.move, {"move_giv": "gross", "move_niv": "net"})):
        categories = F.concat(nothing, F.coalesce("own", F.array().cast("array<bigint>")))
        rows = lines.join(own, "prod_key", "left").select(*keys, F.explode(categories).alias("category_key"), *[F.col(c).alias(m) for m, c in measures.items()])
        parts.append(rows.withColumn("whole", F.col("category_key").isNull()))
    for rows in (sales.garp, sales.outbound):
        measure = rows.columns[-1]
        twice = F.array(F.struct(F.lit(True).alias("whole"), F.lit(None).cast("bigint").alias("category_key")), F.struct(F.lit(False).alias("whole"), "category_key"))
        parts.append(rows.select(*keys, F.explode(twice).alias("part"), measure).select(*keys, "part.*", measure))
    stacked = reduce(lambda one, two: one.unionByName(two, allowMissingColumns=True), parts)
    summed = stacked.groupBy(*keys, "whole", "category_key").agg(*[money(F.sum(m)).alias(m) for m in MEASURES[1:]]).checkpoint(eager=True)

    reported = core_baseline_kpis(aligned_quarter_measures([summed.where("whole").drop("whole", "category_key")]), mapped)
    names = scope_categories(dims.tables.category_dim, "core")
    single = summed.where(~F.col("whole")).join(names, "category_key").join(mapped.select(KEY, "category_key", "fn_code"), [KEY, "category_key"], "left")
    group = (*P, "fn_code", "category_key", "category", "quarter")
    both = single.select(*group, *MEASURES[1:]).unionByName(
        reported.select(*group, F.col("ships_in_giv").alias("reported_ships_in_giv")), allowMissingColumns=True)
    z = money_zero()
    totals = both.groupBy(*group).agg(*[F.coalesce(money(F.sum(m)), z).alias(m) for m in (*MEASURES[1:], "reported_ships_in_giv")])
    return totals.select(*group, money(F.col("ship_giv") + F.col("move_giv")).alias("ships_in_giv"), *MEASURES[1:], "reported_ships_in_giv")


def _parties(master: DataFrame, key: str, tests: dict[str, Column]) -> DataFrame:
    """Per integer key, the account code of each row and the scenarios whose test it passes."""
    rules = F.array_compact(F.array(*[F.when(test, F.lit(code)) for code, test in tests.items()]))
    return master.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("party")).agg(
        F.collect_list(F.struct(F.col("fn_code").alias("code"), rules.alias("rules"))).alias("found"))


def _labelled(label: str, codes: Column) -> Column:
    return F.transform(codes, lambda code: F.struct(F.lit(label).alias("scenario"), code.alias("fn_code")))


def _credited(s: Scenario) -> Column:
    """The accounts that a scenario credits a sale to, from the sale's looked-up parties."""
    buyers, sellers = (F.filter(side, lambda party: F.array_contains(party["rules"], s.code)) for side in (f"by_{s.customer_via}", "warehouse"))
    credited = buyers if s.credit == "customer" else sellers
    meets = F.col("category").isin(list(s.categories)) & overlap_test(s, F.col("overlap_code")) & (F.size(buyers) > 0)
    if s.warehouse is not None:
        meets &= F.size(sellers) > 0
    codes = F.array_compact(F.transform(credited, lambda party: party["code"]))
    return _labelled(s.code, F.when(meets, codes).otherwise(F.array().cast("array<string>")))


def scenario_coverage(sales: PeriodSales, dims: Dimensions, scenarios: Sequence[Scenario]) -> DataFrame:
    """fn_code, category_key, category, scenario, credited and total gross of the account's sales in a grooming category.

    A sale belongs to the accounts of all its parties: the customer or warehouse
    that received or sold it, the buyer and the owner of the ship-to site. It
    counts once for each scenario that credits it to the account, or under 'none'.
    """
    c, w = dims.customers, dims.warehouses
    customers = _parties(c, "cust_key", {s.code: customer_test(s, c["parent_group"], c[s.customer_flag], c["fn_code"]) for s in scenarios})
    warehouses = _parties(w, "whkey", {s.code: warehouse_test(s, w["wh_group"], w["grooming_flag"], w["fn_code"]) for s in scenarios if s.warehouse})
    owners = dims.sites.groupBy(F.col("site_key").alias("ship_to_site_key")).agg(F.first("owner_key").alias("site"))
    parts = []
    for fact, lines in (("ship", sales.ship.withColumn("cust_key", F.lit(None).cast("bigint"))), ("move", sales.move)):
        rows = lines.join(dims.products("grooming"), "prod_key").groupBy(
            "category_key", "category", "overlap_code", "whkey", "cust_key", "ship_to_site_key").agg(money(F.sum("gross")).alias("gross"))
        rows = rows.join(owners, "ship_to_site_key", "left")
        for name, party, table in (("by_whkey", "whkey", customers), ("by_cust_key", "cust_key", customers), ("by_site", "site", customers), ("warehouse", "whkey", warehouses)):
            rows = rows.join(table.select(F.col("party").alias(party), F.col("found").alias(name)), party, "left").withColumn(
                name, F.coalesce(name, F.array().cast(f"array<{PARTY}>")))
        credits = F.array_distinct(F.concat(*[_credited(s) for s in scenarios if s.fact == fact]))
        everyone = F.concat("by_whkey", "by_cust_key", "by_site", "warehouse")
        rows = rows.withColumn("credits", credits).withColumn(
            "accounts", F.array_distinct(F.array_compact(F.transform(everyone, lambda x: x["code"]))))
        uncredited = F.array_except("accounts", F.transform("credits", lambda x: x["fn_code"]))
        lists = [_labelled("none", uncredited), _labelled("total", F.col("accounts"))]
        parts.append(rows.select("category_key", "category", "gross", F.explode(F.concat("credits", *lists)).alias("x")).select("*", "x.*").drop("x"))
    sums = parts[0].unionByName(parts[1]).groupBy("fn_code", "category_key", "category", "scenario").agg(
        F.coalesce(money(F.sum("gross")), money_zero()).alias("credited")).checkpoint(eager=True)
    totals = sums.where("scenario = 'total'").select("fn_code", "category_key", F.col("credited").alias("total"))
    return sums.where("scenario != 'total'").join(totals, ["fn_code", "category_key"])


def source_conflicts(sales: PeriodSales, dims: Dimensions, mapping: DataFrame) -> DataFrame:
    """Sales whose customer's account differs between the customer master and the mapping, by both codes.

    NULL differs from every code but not from NULL. A sale counts once per core or
    grooming category of its product and per customer row of its party.
    """
    products = dims.products("core").unionByName(dims.products("grooming"))
    parts = [lines.join(products, "prod_key").groupBy(F.lit(fact).alias("fact"), KEY, F.col(party).alias("cust_key"), "category_key", "category").agg(
        F.sum("rows").alias("row_count"), money(F.sum("gross")).alias("gross")) for fact, lines, party in (("ship", sales.ship, "whkey"), ("move", sales.move, "cust_key"))]
    customers = dims.customers.select("cust_key", F.col("fn_code").alias("customer_code"))
    assigned = latest_mapping(mapping).select(KEY, "category_key", F.col("fn_code").alias("mapping_code"))
    both = parts[0].unionByName(parts[1]).join(customers, "cust_key").join(assigned, [KEY, "category_key"], "left")
    return both.where(~F.col("customer_code").eqNullSafe(F.col("mapping_code"))).groupBy(
        "fact", "category_key", "category", "customer_code", "mapping_code").agg(F.sum("row_count").alias("row_count"), money(F.sum("gross")).alias("gross"))


def patch_history(missing: DataFrame, ship_patch: DataFrame, move_patch: DataFrame) -> DataFrame:
    """Per half and direct account that needed the core patch: its number of names and what the patch added."""
    names = missing.groupBy(*P, "fn_code").agg(F.count("*").alias("names"))
    z = money_zero()
    added = ship_patch.unionByName(move_patch).groupBy(*P, "fn_code").agg(*[
        F.coalesce(money(F.sum(m)), z).alias(m) for m in ("ship_giv", "move_giv", "move_niv")])
    return added.join(names, [*P, "fn_code"]).select(
        *P, "fn_code", "names", money(F.col("ship_giv") + F.col("move_giv")).alias("ships_in_giv"), "ship_giv", "move_giv", "move_niv")

"""Fiscal-half sales baselines on Spark.

The library restates one fiscal half of actual sales under next year's customer
structure, as a starting point for finance targets. It rolls shipments and
indirect sales up to fiscal quarters, resolves versioned account and organisation
data to the latest record, credits each sale to a customer or wholesaler account
through declarative rules, patches direct accounts that the mapping misses, and
reports six measures by account, channel, category and quarter.

Every step is a function from DataFrames to DataFrames; nothing is collected to
the driver except a handful of bounded scalars (period bounds, size checks).
"""

from sales_baseline.config import (
    CORE_CATEGORIES,
    DEFAULT_FY,
    DEFAULT_HALF,
    ELECTRO_CATEGORIES,
    GROOMING_CATEGORIES,
    REPORT_COLUMNS,
)

__all__ = [
    "CORE_CATEGORIES",
    "DEFAULT_FY",
    "DEFAULT_HALF",
    "ELECTRO_CATEGORIES",
    "GROOMING_CATEGORIES",
    "REPORT_COLUMNS",
]

"""Column expressions and small DataFrame helpers shared by the operators."""

from sales_baseline.functions.columns import (
    as_double,
    blank_trimmed,
    channel_of,
    exact_sum,
    money,
    money_zero,
    party_key,
)
from sales_baseline.functions.latest import latest_per_key

__all__ = [
    "as_double",
    "blank_trimmed",
    "channel_of",
    "exact_sum",
    "latest_per_key",
    "money",
    "money_zero",
    "party_key",
]

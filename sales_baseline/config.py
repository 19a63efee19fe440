"""Business constants of the baseline report.

These values decide which rows the report counts, so they must match the
finance definitions exactly: category names are compared as exact text
(case and blanks count), flag values likewise.
"""

from __future__ import annotations

from pyspark.sql.types import DecimalType

# Default reporting period: fiscal year label and half ('1H' Jul-Dec, '2H' Jan-Jun).
DEFAULT_FY = "FY2425"
DEFAULT_HALF = "2H"
HALVES = ("1H", "2H")

# Category names of each division's scope, in the order finance lists them.
CORE_CATEGORIES = (
    "Laundry",
    "Fabric Enhancer",
    "Dish Care",
    "Air Care",
    "Baby Care",
    "Feminine Care",
    "Hair Care",
)
GROOMING_CATEGORIES = ("Shave Care", "Oral Care", "Appliances")
ELECTRO_CATEGORIES = ("Oral Care", "Appliances")
SCOPES = {
    "core": CORE_CATEGORIES,
    "grooming": GROOMING_CATEGORIES,
    "electro": ELECTRO_CATEGORIES,
}

# Product status codes marking an overlap product shared by grooming and electro.
OVERLAP_CODES = ("Zakka-Oral", "Zakka-Appliances")

# Customer and warehouse attribute values the attribution rules test.
RETAIL_GROUP = "RT"
ELECTRO_WAREHOUSE_GROUP = "WS Electro"
CORE_DIRECT_FLAG = "Z-DC"
GROOMING_DIRECT_FLAG = "G-DC"
GROOMING_NONCALL_FLAG = "G-NC"
ELECTRO_DIRECT_FLAG = "E-DC"
ELECTRO_NONCALL_FLAG = "E-NC"

# Account-name prefixes: 'FN' names a direct account, 'WS#' a wholesale one.
DIRECT_NAME_PREFIX = "FN"
WHOLESALE_NAME_PREFIX = "WS#"

# Channel labels and division labels written into the report.
DIRECT_CHANNEL = "DC"
WHOLESALE_CHANNEL = "WS"
CORE_DIVISION = "Zakka"
ELECTRO_DIVISION = "Electro"

# The shared 16-column layout of every baseline report.
REPORT_COLUMNS = (
    "fn_code",
    "fn_name",
    "dc_ws",
    "category",
    "z_e",
    "quarter",
    "org2",
    "org3",
    "org4",
    "org5",
    "ships_in_giv",
    "ship_giv",
    "move_giv",
    "move_niv",
    "garp",
    "outbound",
)
MEASURES = ("ships_in_giv", "ship_giv", "move_giv", "move_niv", "garp", "outbound")
REPORT_SORT = ("fn_code", "quarter", "category", "dc_ws")

# Money is summed exactly as decimals and turned into double only on output.
MONEY = DecimalType(38, 4)

"""Column names and types of the stored registry tables."""

from __future__ import annotations

from pyspark.sql import types as T

COMPANY_COLUMNS = [
    "company_id",
    "legal_name",
    "legal_nature_code",
    "responsible_role_code",
    "share_capital",
    "size_code",
    "federative_entity",
]

BRANCH_COLUMNS = [
    "company_id",
    "branch_no",
    "check_digits",
    "trade_name",
    "status_code",
    "activity_code",
    "district",
    "state",
    "municipality_code",
]

PARTNER_COLUMNS = ["company_id", "partner_name", "partner_role_code"]

LOOKUP_COLUMNS = ["code", "description"]

# The establishment key: base id, branch number and check digits.
BRANCH_KEY = ["company_id", "branch_no", "check_digits"]

# Columns of a branch as a dossier lists it, in display order.
BRANCH_ROW_COLUMNS = [
    "company_id",
    "branch_no",
    "check_digits",
    "trade_name",
    "state",
    "municipality_code",
    "municipality_name",
    "status_code",
    "activity_code",
    "activity_name",
]

SEARCH_COLUMNS = ["company_id", "legal_name", "legal_nature_code", "legal_nature"]

HEADER_COLUMNS = SEARCH_COLUMNS + ["share_capital"]


def _strings(names):
    return [T.StructField(n, T.StringType(), True) for n in names]


COMPANIES = T.StructType(
    [
        T.StructField(n, T.DoubleType() if n == "share_capital" else T.StringType(), True)
        for n in COMPANY_COLUMNS
    ]
)
BRANCHES = T.StructType(_strings(BRANCH_COLUMNS))
PARTNERS = T.StructType(_strings(PARTNER_COLUMNS))
LOOKUP = T.StructType(_strings(LOOKUP_COLUMNS))

TABLE_SCHEMAS = {
    "companies": COMPANIES,
    "branches": BRANCHES,
    "partners": PARTNERS,
    "activities": LOOKUP,
    "municipalities": LOOKUP,
    "legal_natures": LOOKUP,
}

TABLE_NAMES = list(TABLE_SCHEMAS)

BRANCH_STRUCT = T.StructType(_strings(BRANCH_ROW_COLUMNS[1:]))
PARTNER_STRUCT = T.StructType(_strings(PARTNER_COLUMNS[1:]))

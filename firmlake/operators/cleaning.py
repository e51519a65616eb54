"""Turn raw extract rows into the stored registry tables.

Each loader keeps one output row per raw row: nothing is de-duplicated,
validated or dropped here, so repeats, orphans and unknown codes reach the
stored tables exactly as they arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions.text import blank_to_null, clean_text, parse_decimal_comma


def load_companies(raw: DataFrame, keep_lot: bool = False) -> DataFrame:
    """Clean company records: upper-case trimmed name, numeric capital, optional entity."""
    extra = [F.col("lot")] if keep_lot else []
    return raw.select(
        F.col("company_id"),
        clean_text(F.col("legal_name")).alias("legal_name"),
        F.col("legal_nature_code"),
        F.col("responsible_role_code"),
        parse_decimal_comma(F.col("share_capital")).alias("share_capital"),
        F.col("size_code"),
        blank_to_null(F.col("federative_entity")).alias("federative_entity"),
        *extra,
    )


def branch_fields() -> list[Column]:
    """The nine fields of an establishment that the registry keeps, cleaned."""
    return [
        F.col("company_id"),
        F.col("branch_no"),
        F.col("check_digits"),
        clean_text(F.col("trade_name")).alias("trade_name"),
        clean_text(F.col("status_code")).alias("status_code"),
        clean_text(F.col("activity_code"), upper=False).alias("activity_code"),
        clean_text(F.col("district")).alias("district"),
        clean_text(F.col("state")).alias("state"),
        clean_text(F.col("municipality_code")).alias("municipality_code"),
    ]


def load_branches(raw: DataFrame, keep_lot: bool = False) -> DataFrame:
    """Clean establishment records down to the nine fields the registry keeps."""
    extra = [F.col("lot")] if keep_lot else []
    return raw.select(*branch_fields(), *extra)


def load_partners(raw: DataFrame, keep_lot: bool = False) -> DataFrame:
    """Clean partner records: company, name and role. NULL names stay at this stage."""
    extra = [F.col("lot")] if keep_lot else []
    return raw.select(
        F.col("company_id"),
        clean_text(F.col("partner_name")).alias("partner_name"),
        clean_text(F.col("partner_role_code")).alias("partner_role_code"),
        *extra,
    )


def load_lookup(raw: DataFrame) -> DataFrame:
    """A code lookup is stored unchanged; a code listed twice keeps both rows."""
    return raw.select(F.col("code"), F.col("description"))

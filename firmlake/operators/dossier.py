"""Company dossiers: header, establishments and partners.

Single-company lookups of the original web form become whole-table plans:
every output carries ``company_id``, children are reduced per company before
they meet the header (no fan-out join), and the lookups are joined through
Spark's size-checked broadcast.
"""

from __future__ import annotations

from dataclasses import replace
from typing import Iterable, Optional, Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions.labels import (
    MISSING_ACTIVITY,
    MISSING_TEXT,
    capital_label,
    full_tax_id,
    legal_nature_label,
    location_label,
    or_default,
    status_label,
)
from firmlake.functions.text import as_column, is_off, like_literal, trim_spaces
from firmlake.operators.lookups import with_description
from firmlake.plans.registry import Registry
from firmlake.schema import (
    BRANCH_ROW_COLUMNS,
    BRANCH_STRUCT,
    HEADER_COLUMNS,
    PARTNER_STRUCT,
)

BRANCH_FIELDS = BRANCH_ROW_COLUMNS[1:]
PARTNER_FIELDS = ["partner_name", "partner_role_code"]


# ---------------------------------------------------------------------------
# Branch filters. Each is off when its term is NULL or ''; terms may be
# literals or per-row columns (a request's own filters).


def state_matches(state) -> Column:
    term = as_column(state)
    return is_off(term) | (F.col("state") == F.upper(F.btrim(term, F.lit(" "))))


def municipality_matches(municipality) -> Column:
    """Case-insensitive substring of the municipality name; NULL names never match."""
    term = as_column(municipality)
    pattern = F.concat(F.lit("%"), F.lower(like_literal(term)), F.lit("%"))
    return is_off(term) | F.coalesce(F.like(F.lower(F.col("municipality_name")), pattern), F.lit(False))


def status_matches(status) -> Column:
    term = as_column(status)
    return is_off(term) | (F.col("status_code") == term)


def activity_matches(activity) -> Column:
    term = as_column(activity)
    return is_off(term) | (F.col("activity_code") == F.btrim(term, F.lit(" ")))


def branch_filter(state=None, municipality=None, status=None, activity=None) -> Column:
    """All active branch filters ANDed; none active keeps every row."""
    return (
        state_matches(state)
        & municipality_matches(municipality)
        & status_matches(status)
        & activity_matches(activity)
    )


# ---------------------------------------------------------------------------
# Branches and partners


def branch_rows(reg: Registry) -> DataFrame:
    """Branch rows with municipality and activity names, before de-duplication."""
    branches = reg.branches.select(
        "company_id", "branch_no", "check_digits", "trade_name", "state",
        "municipality_code", "status_code", "activity_code",
    )
    named = with_description(branches, reg.municipalities, "municipality_code", "municipality_name")
    named = with_description(named, reg.activities, "activity_code", "activity_name")
    return named.select(*BRANCH_ROW_COLUMNS)


def company_branches(
    reg: Registry,
    state: Optional[str] = None,
    municipality: Optional[str] = None,
    status: Optional[str] = None,
    activity: Optional[str] = None,
) -> DataFrame:
    """Distinct branches of every company passing the active filters.

    Rows equal in all ten columns collapse (district is not one of them, so
    re-extracts that differ only there merge). Orphan branches are kept.
    Filters on branch columns are pushed below the lookup joins by Catalyst.
    """
    return branch_rows(reg).filter(branch_filter(state, municipality, status, activity)).distinct()


def company_partners(reg: Registry) -> DataFrame:
    """Distinct (company, name, role) of partners with a name; '' names stay."""
    return (
        reg.partners.filter(F.col("partner_name").isNotNull())
        .select("company_id", "partner_name", "partner_role_code")
        .distinct()
    )


# ---------------------------------------------------------------------------
# Headers and dossiers


def company_headers(reg: Registry) -> DataFrame:
    """One header per company id: name, legal nature and capital.

    When an id has several records (or its code several descriptions) the
    header is the smallest joined row, a deterministic pick made with a
    partial aggregate, so a very repeated id never gathers in one task.
    """
    joined = with_description(
        reg.companies.select("company_id", "legal_name", "legal_nature_code", "share_capital"),
        reg.legal_natures,
        "legal_nature_code",
        "legal_nature",
    )
    picked = joined.groupBy("company_id").agg(
        F.min(F.struct("legal_name", "legal_nature_code", "legal_nature", "share_capital")).alias("h")
    )
    return picked.select("company_id", "h.legal_name", "h.legal_nature_code", "h.legal_nature", "h.share_capital")


def _empty_array(element_type) -> Column:
    from pyspark.sql import types as T

    return F.array().cast(T.ArrayType(element_type))


def nest_branches(rows: DataFrame, key: str = "company_id") -> DataFrame:
    """One sorted array of branch structs per ``key``, built by a partial aggregate."""
    return rows.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(*BRANCH_FIELDS))).alias("branches"))


def nest_partners(rows: DataFrame, key: str = "company_id") -> DataFrame:
    """One sorted array of partner structs per ``key``."""
    return rows.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(*PARTNER_FIELDS))).alias("partners"))


def with_counts(df: DataFrame) -> DataFrame:
    """Replace missing lists by empty ones and add their sizes as counts."""
    branches_col = F.coalesce(F.col("branches"), _empty_array(BRANCH_STRUCT))
    partners_col = F.coalesce(F.col("partners"), _empty_array(PARTNER_STRUCT))
    return (
        df.withColumn("branches", branches_col)
        .withColumn("partners", partners_col)
        .withColumn("branch_count", F.size("branches").cast("long"))
        .withColumn("partner_count", F.size("partners").cast("long"))
    )


def chosen_companies(reg: Registry, ids: Union[DataFrame, Iterable[str]]) -> Registry:
    """The registry narrowed to the companies in ``ids``: a table with ``company_id``, or a few ids themselves.

    NULL and '' choose nothing, repeated ids count once. Each table is narrowed
    before anything else happens to it: by a semi join, which Spark broadcasts
    when the ids are few, or by a filter on the ids. The filter reaches the
    scans, and a stored registry lies in order of company ids, so a lookup of
    one company opens a file or two of each table.
    """
    if isinstance(ids, DataFrame):
        wanted = ids.select("company_id").filter("company_id != ''").distinct()
        narrow = lambda table: table.join(wanted, on="company_id", how="left_semi")
    else:
        listed = sorted({i for i in ids if i})
        narrow = lambda table: table.filter(F.col("company_id").isin(listed))
    return replace(reg, companies=narrow(reg.companies), branches=narrow(reg.branches), partners=narrow(reg.partners))


def dossiers(
    reg: Registry,
    ids: Union[DataFrame, Iterable[str], None] = None,
    state: Optional[str] = None,
    municipality: Optional[str] = None,
    status: Optional[str] = None,
    activity: Optional[str] = None,
) -> DataFrame:
    """The dossier of every company: header, distinct branches and named partners.

    With ``ids``, only of those companies. The filters narrow the branches and
    their count; header and partners never depend on them, and a company
    without a passing branch keeps its row. Each child table is reduced to one
    array per company before it meets the header, so the join never multiplies
    rows. Branches and partners whose id has no company record appear nowhere.
    """
    if ids is not None:
        reg = chosen_companies(reg, ids)
    branches = company_branches(reg, state, municipality, status, activity)
    out = (
        company_headers(reg)
        .join(nest_branches(branches), on="company_id", how="left")
        .join(nest_partners(company_partners(reg)), on="company_id", how="left")
    )
    return with_counts(out).select(*HEADER_COLUMNS, "branches", "partners", "branch_count", "partner_count")


def dossier_counts(reg: Registry) -> DataFrame:
    """Distinct branch and named-partner counts per company, 0 when none.

    Counts are partial aggregates per company, so no list is ever built.
    """
    ids = reg.companies.select("company_id").distinct()
    b = company_branches(reg).groupBy("company_id").agg(F.count(F.lit(1)).alias("branch_count"))
    p = company_partners(reg).groupBy("company_id").agg(F.count(F.lit(1)).alias("partner_count"))
    out = ids.join(b, on="company_id", how="left").join(p, on="company_id", how="left")
    return out.select(
        "company_id",
        F.coalesce("branch_count", F.lit(0)).cast("long").alias("branch_count"),
        F.coalesce("partner_count", F.lit(0)).cast("long").alias("partner_count"),
    )


# ---------------------------------------------------------------------------
# Display labels


def branch_labels(reg: Registry) -> DataFrame:
    """Every listed branch with its tax id, trade name, activity, location and status labels."""
    rows = company_branches(reg)
    return rows.select(
        "company_id",
        "branch_no",
        "check_digits",
        "status_code",
        "activity_code",
        full_tax_id(F.col("company_id"), F.col("branch_no"), F.col("check_digits")).alias("tax_id_label"),
        or_default(F.col("trade_name"), MISSING_TEXT).alias("trade_name_label"),
        or_default(F.col("activity_name"), MISSING_ACTIVITY).alias("activity_label"),
        location_label(F.col("municipality_name"), F.col("municipality_code"), F.col("state")).alias("location_label"),
        status_label(F.col("status_code")).alias("status_label"),
    )


def company_labels(reg: Registry) -> DataFrame:
    """Every company record with its legal-nature labels and capital in reais."""
    joined = with_description(reg.companies, reg.legal_natures, "legal_nature_code", "legal_nature")
    return joined.select(
        "company_id",
        "legal_name",
        or_default(F.col("legal_nature"), MISSING_TEXT).alias("list_nature_label"),
        legal_nature_label(F.col("legal_nature_code"), F.col("legal_nature")).alias("nature_label"),
        capital_label(F.col("share_capital")).alias("capital_label"),
    )

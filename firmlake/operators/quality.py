"""Data-quality audits of the raw extracts and the cleaned registry.

They explain surprises in search and dossier results: repeated ids turn a
single match into a list, repeated lookup codes multiply joined rows, orphan
rows never show in a dossier, unknown codes show as missing names, and an
unparseable capital stops the ingest. Every audit aggregates before it joins,
so a key repeated millions of times travels as one partial count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions.text import capital_parses
from firmlake.operators.lookups import known_codes
from firmlake.plans.registry import Registry
from firmlake.schema import BRANCH_KEY, COMPANY_COLUMNS


def _count(name: str):
    return F.count(F.lit(1)).alias(name)


def duplicate_lookup_codes(reg: Registry) -> DataFrame:
    """Lookup codes listed more than once, with their distinct descriptions sorted."""
    parts = []
    for lookup, df in (
        ("activities", reg.activities),
        ("municipalities", reg.municipalities),
        ("legal_natures", reg.legal_natures),
    ):
        parts.append(
            df.groupBy("code")
            .agg(_count("rows"), F.sort_array(F.collect_set("description")).alias("descriptions"))
            .filter(F.col("rows") >= 2)
            .select(F.lit(lookup).alias("lookup"), "code", "rows", "descriptions")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repeated_company_ids(companies_with_lot: DataFrame) -> DataFrame:
    """Company ids carried by two or more records, with distinct-row and lot detail.

    ``companies_with_lot`` is the cleaned company table with its ``lot`` column.
    """
    row = F.struct(*[F.col(c) for c in COMPANY_COLUMNS])
    return (
        companies_with_lot.groupBy("company_id")
        .agg(
            _count("rows"),
            F.count_distinct(row).alias("distinct_rows"),
            F.sort_array(F.collect_set("lot")).alias("lots"),
        )
        .filter(F.col("rows") >= 2)
    )


def collapsed_branch_copies(reg: Registry) -> DataFrame:
    """Branch records the dossier merges, with their copy and district counts."""
    keys = [
        "company_id", "branch_no", "check_digits", "trade_name", "state",
        "municipality_code", "status_code", "activity_code",
    ]
    return (
        reg.branches.groupBy(*keys)
        .agg(_count("copies"), F.count_distinct("district").alias("districts"))
        .filter(F.col("copies") >= 2)
    )


def capital_parse_failures(company_extract: DataFrame) -> DataFrame:
    """Raw company rows whose share capital would stop the ingest."""
    return company_extract.filter(~capital_parses(F.col("share_capital"))).select(
        "company_id", "lot", "share_capital"
    )


def _is_digits(c, n: int):
    return F.coalesce(c.rlike(f"^[0-9]{{{n}}}\\z"), F.lit(False))


def validate_extracts(company_extract: DataFrame, branch_extract: DataFrame, partner_extract: DataFrame) -> DataFrame:
    """Rows breaking the registry layout, per extract and rule, zeros included.

    Each extract is scanned once with a global aggregate; only a handful of
    counters leave each task.
    """

    def bad(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    cid = F.col("company_id")
    comp = company_extract.agg(
        bad(~_is_digits(cid, 8)).alias("bad_company_id"),
        bad(~capital_parses(F.col("share_capital"))).alias("bad_capital"),
    )
    br = branch_extract.agg(
        bad(~_is_digits(cid, 8)).alias("bad_company_id"),
        bad(~_is_digits(F.col("branch_no"), 4)).alias("bad_branch_no"),
        bad(~_is_digits(F.col("check_digits"), 2)).alias("bad_check_digits"),
    )
    pa = partner_extract.agg(bad(~_is_digits(cid, 8)).alias("bad_company_id"))

    def rows(df, extract, rules):
        stacked = ", ".join(f"'{r}', {r}" for r in rules)
        return df.selectExpr(f"stack({len(rules)}, {stacked}) as (rule, rows)").select(
            F.lit(extract).alias("extract"), "rule", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
        )

    return (
        rows(comp, "company_extract", ["bad_company_id", "bad_capital"])
        .unionByName(rows(br, "branch_extract", ["bad_company_id", "bad_branch_no", "bad_check_digits"]))
        .unionByName(rows(pa, "partner_extract", ["bad_company_id"]))
    )


def _company_ids(reg: Registry) -> DataFrame:
    return reg.companies.select("company_id").distinct()


def orphan_branches(reg: Registry) -> DataFrame:
    """Distinct branch keys whose company id matches no company record."""
    copies = reg.branches.groupBy(*BRANCH_KEY).agg(_count("copies"))
    return copies.join(_company_ids(reg), on="company_id", how="left_anti")


def orphan_partners(reg: Registry) -> DataFrame:
    """Partner company ids with no company record, with their row counts."""
    rows = reg.partners.groupBy("company_id").agg(_count("partner_rows"))
    return rows.join(_company_ids(reg), on="company_id", how="left_anti")


def companies_without_branches(reg: Registry) -> DataFrame:
    """Company ids with no establishment at all."""
    rows = reg.companies.groupBy("company_id").agg(_count("company_rows"))
    with_branch = reg.branches.select("company_id").distinct()
    return rows.join(with_branch, on="company_id", how="left_anti")


def _unknown(df: DataFrame, column: str, lookup: DataFrame, count_name: str) -> DataFrame:
    used = df.filter(F.col(column).isNotNull()).groupBy(column).agg(_count(count_name))
    return used.join(known_codes(lookup, column), on=column, how="left_anti")


def unknown_activity_codes(reg: Registry) -> DataFrame:
    return _unknown(reg.branches, "activity_code", reg.activities, "branch_rows")


def unknown_municipality_codes(reg: Registry) -> DataFrame:
    return _unknown(reg.branches, "municipality_code", reg.municipalities, "branch_rows")


def unknown_legal_nature_codes(reg: Registry) -> DataFrame:
    return _unknown(reg.companies, "legal_nature_code", reg.legal_natures, "company_rows")

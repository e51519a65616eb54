"""One current record per establishment, and what is counted from it.

Extracts repeat: exact copies within a lot, and re-extracts in later lots.
The register keeps each establishment once, as its newest lot has it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.functions.text import trim_spaces
from firmlake.operators.cleaning import branch_fields, load_companies
from firmlake.operators.lookups import first_descriptions

CLOSED = "08"

REGISTER_COLUMNS = [
    "company_id",
    "branch_no",
    "check_digits",
    "legal_name",
    "legal_nature_code",
    "legal_nature",
    "share_capital",
    "trade_name",
    "status_code",
    "status_date",
    "start_date",
    "activity_code",
    "activity_name",
    "secondary_activities",
    "district",
    "postal_code",
    "state",
    "municipality_code",
    "municipality_name",
    "email",
]


def current_records(raw: DataFrame, *keys: str) -> DataFrame:
    """The raw row of the highest lot for each key.

    Of several there, the least wins, comparing fields in column order with
    NULLs first. A partial aggregate, so copies of one record never gather in
    one task.
    """
    fields = [c for c in raw.columns if c != "lot" and c not in keys]
    newest = F.min(F.struct((-F.col("lot")).alias("age"), *fields)).alias("r")
    return raw.groupBy(*keys).agg(newest).select(*keys, *[F.col("r")[c].alias(c) for c in fields])


def read_date(c: Column) -> Column:
    """YYYYMMDD text as a date; NULL unless it is eight digits that form one."""
    return F.when(c.rlike(r"^[0-9]{8}\z"), F.try_to_date(c, "yyyyMMdd"))


def code_list(c: Column) -> Column:
    """The trimmed codes between commas without blank ones; empty for NULL."""
    codes = F.transform(F.split(F.coalesce(c, F.lit("")), ","), trim_spaces)
    return F.filter(codes, lambda code: code != "")


def establishments(branch_extract: DataFrame) -> DataFrame:
    """Each establishment's current record: cleaned fields, dates and secondary activities."""
    return current_records(branch_extract, "company_id", "branch_no").select(
        *branch_fields(),
        read_date(F.col("status_date")).alias("status_date"),
        read_date(F.col("start_date")).alias("start_date"),
        code_list(F.col("secondary_activities")).alias("secondary_activities"),
        "postal_code",
        "email",
    )


def establishment_register(
    branch_extract: DataFrame,
    company_extract: DataFrame,
    activities: DataFrame,
    municipalities: DataFrame,
    legal_natures: DataFrame,
) -> DataFrame:
    """Every establishment once, with its company and its codes explained.

    Orphans stay, with NULL company fields. A code with several descriptions
    takes the smallest, so no join adds rows.
    """
    companies = load_companies(current_records(company_extract, "company_id"))
    natures = first_descriptions(legal_natures, "legal_nature_code", "legal_nature")
    companies = companies.select("company_id", "legal_name", "legal_nature_code", "share_capital").join(natures, "legal_nature_code", "left")
    return (
        establishments(branch_extract)
        .join(companies, "company_id", "left")
        .join(first_descriptions(activities, "activity_code", "activity_name"), "activity_code", "left")
        .join(first_descriptions(municipalities, "municipality_code", "municipality_name"), "municipality_code", "left")
        .select(*REGISTER_COLUMNS)
    )


def dated_establishments(branch_extract: DataFrame) -> DataFrame:
    """Establishments with the dates they need, and ``closed_on``, NULL while they are open.

    One opens on its start date and, if its status is closed, closes on its
    status date. Those without a date that they need are left out.
    """
    closed = F.coalesce(F.col("status_code") == CLOSED, F.lit(False))
    dated = establishments(branch_extract).filter(F.col("start_date").isNotNull() & (~closed | F.col("status_date").isNotNull()))
    return dated.withColumn("closed_on", F.when(closed, F.col("status_date")))


def branch_stock_by_month(branch_extract: DataFrame) -> DataFrame:
    """Openings, closures and open establishments per state and month with either.

    The running total works on one row per state and month.
    """
    dated = dated_establishments(branch_extract)
    event = lambda date, opened: F.struct(F.trunc(date, "month").alias("month"), F.lit(opened).alias("opened"))
    events = F.when(F.col("closed_on").isNotNull(), F.array(event("start_date", 1), event("closed_on", 0))).otherwise(F.array(event("start_date", 1)))
    monthly = (
        dated.select("state", F.inline(events))
        .groupBy("state", "month")
        .agg(F.sum("opened").alias("openings"), F.sum(1 - F.col("opened")).alias("closures"))
    )
    so_far = Window.partitionBy("state").orderBy("month")
    return monthly.withColumn("open_at_end", F.sum(F.col("openings") - F.col("closures")).over(so_far))


def activity_pairs(branch_extract: DataFrame) -> DataFrame:
    """How many establishments carry on each pair of activities, main or secondary.

    Establishments with equal sets of activities are counted before their
    pairs are listed.
    """
    every = F.concat(F.array("activity_code"), "secondary_activities")
    held = F.array_sort(F.array_distinct(F.filter(every, lambda code: code.isNotNull() & (code != ""))))
    sets = establishments(branch_extract).select(held.alias("held")).filter(F.size("held") > 1).groupBy("held").count()
    first = sets.select("held", "count", F.explode("held").alias("activity_a"))
    pairs = first.select("activity_a", F.explode(F.filter("held", lambda code: code > F.col("activity_a"))).alias("activity_b"), "count")
    return pairs.groupBy("activity_a", "activity_b").agg(F.sum("count").alias("branches"))

"""Establishment ids that lost their leading zeros or have wrong check digits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.operators.cleaning import load_branches
from firmlake.operators.establishments import tax_id_is_valid
from firmlake.schema import BRANCH_KEY


def _sound(company_id: Column) -> Column:
    """Whether an id, with the row's branch number and check digits, makes a valid tax id."""
    shaped = company_id.rlike(r"^[0-9]{8}\z") & F.col("branch_no").rlike(r"^[0-9]{4}\z") & F.col("check_digits").rlike(r"^[0-9]{2}\z")
    valid = F.when(shaped, tax_id_is_valid(F.concat(company_id, "branch_no", "check_digits")))
    return F.coalesce(valid, F.lit(False))


def repaired_id() -> Column:
    """The company id with its zeros back, if they make the tax id valid; else NULL."""
    padded = F.lpad("company_id", 8, "0")
    return F.when(F.col("company_id").rlike(r"^[0-9]{1,7}\z") & _sound(padded), padded)


def repaired_branches(branch_extract: DataFrame) -> DataFrame:
    """The cleaned establishments, one row per raw row, with repaired ids in place."""
    return load_branches(branch_extract.withColumn("company_id", F.coalesce(repaired_id(), "company_id")))


def unsound_branch_ids(branch_extract: DataFrame, company_extract: DataFrame) -> DataFrame:
    """Every distinct establishment id that isn't a valid tax id, and its repair if there is one.

    ``has_company`` tells whether the repaired id, or else the id as it is,
    has a company record; ``copies`` counts the rows with the id. Valid ids are
    dropped in the scan, before anything is shuffled.
    """
    unsound = branch_extract.filter(~_sound(F.col("company_id"))).groupBy(*BRANCH_KEY).agg(F.count(F.lit(1)).alias("copies"))
    repaired = unsound.withColumn("repaired_id", repaired_id()).withColumn("used_id", F.coalesce("repaired_id", "company_id"))
    known = company_extract.select(F.col("company_id").alias("used_id")).distinct().withColumn("known", F.lit(True))
    found = repaired.join(known, "used_id", "left")
    return found.select(*BRANCH_KEY, "repaired_id", F.coalesce("known", F.lit(False)).alias("has_company"), "copies")

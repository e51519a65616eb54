"""Companies that own part of others, directly or through other companies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.session import ensure_checkpoint_dir

COMPANY_PARTNER = "1"


def direct_owners(partner_extract: DataFrame) -> DataFrame:
    """(company_id, owner_id) of partners that are companies with a full tax id, without self-holdings."""
    is_company = (F.col("partner_type") == COMPANY_PARTNER) & F.col("partner_doc").rlike(r"^[0-9]{14}\z")
    held = partner_extract.filter(is_company).select("company_id", F.substring("partner_doc", 1, 8).alias("owner_id"))
    return held.filter("company_id != owner_id").distinct()


def company_owners(partner_extract: DataFrame) -> DataFrame:
    """Every owner of every company and the fewest holdings that lead to it.

    The reach doubles in each round: owners at exactly the reach so far are
    joined with their own owners up to it. So a chain of 1,000 holdings takes
    ten rounds, circles end, and each round's new pairs are checkpointed.
    """
    ensure_checkpoint_dir(partner_extract.sparkSession)
    found = direct_owners(partner_extract).withColumn("steps", F.lit(1)).checkpoint()
    reach = 1
    while not (edge := found.filter(F.col("steps") == reach)).isEmpty():
        onward = found.select(F.col("company_id").alias("owner_id"), F.col("owner_id").alias("next_id"), F.col("steps").alias("more"))
        further = edge.join(onward, "owner_id").filter("company_id != next_id").groupBy("company_id", F.col("next_id").alias("owner_id"))
        new = further.agg(F.min(F.col("steps") + F.col("more")).alias("steps")).join(found, ["company_id", "owner_id"], "left_anti").checkpoint()
        found = found.unionByName(new)
        reach *= 2
    return found

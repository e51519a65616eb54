"""How long establishments stay open, by activity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.operators.register import dated_establishments


def whole_years(start: Column, end: Column) -> Column:
    """Anniversaries of ``start`` up to ``end``; 29 February has its own on the 28th in other years."""
    years = F.year(end) - F.year(start)
    return years - (F.add_months(start, years * 12) > end).cast("int")


def establishment_survival(branch_extract: DataFrame, as_of: date) -> DataFrame:
    """The share of establishments still open after each year, per activity (Kaplan-Meier).

    An establishment is at risk in each whole year since it opened that ends
    by ``as_of``, up to the one in which it closes. Those that close before
    they open are left out. Establishments are counted by their last year
    first, so the years are listed for a few counts and not for each of them.
    """
    opened = dated_establishments(branch_extract).filter("closed_on is null or closed_on >= start_date")
    closing, complete = whole_years(F.col("start_date"), F.col("closed_on")), whole_years(F.col("start_date"), F.lit(as_of))
    lives = opened.select("activity_code", closing.alias("closing"), complete.alias("complete")).filter("complete > 0")
    closes = F.coalesce(F.col("closing") < F.col("complete"), F.lit(False))
    last = F.when(closes, F.col("closing")).otherwise(F.col("complete") - 1)
    ends = lives.groupBy("activity_code", last.alias("last")).agg(F.count(F.lit(1)).alias("n"), F.count_if(closes).alias("n_closed"))

    years = ends.select("activity_code", "last", "n", "n_closed", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("year"))
    counts = years.groupBy("activity_code", "year").agg(
        F.sum("n").alias("at_risk"), F.sum(F.when(F.col("year") == F.col("last"), F.col("n_closed")).otherwise(0)).alias("closed")
    )
    so_far = Window.partitionBy("activity_code").orderBy("year")
    return counts.withColumn("surviving", F.product(1 - F.col("closed") / F.col("at_risk")).over(so_far))

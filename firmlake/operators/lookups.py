"""Joins against the code lookups.

Lookups are small and fixed in size (thousands of rows), so Spark's
size-checked join selection (``spark.sql.autoBroadcastJoinThreshold`` on the
planned size, and AQE on the measured size) broadcasts them and keeps the big
side unshuffled. No broadcast is forced: a lookup that outgrew the threshold
would fall back to a shuffled join instead of failing the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_description(df: DataFrame, lookup: DataFrame, key: str, name: str) -> DataFrame:
    """Left join adding ``name`` as the lookup description of ``df[key]``.

    Unknown or NULL codes give NULL; a code listed twice gives two rows.
    """
    side = lookup.select(F.col("code").alias(key), F.col("description").alias(name))
    return df.join(side, on=key, how="left")


def first_descriptions(lookup: DataFrame, key: str, name: str) -> DataFrame:
    """One description per code: the smallest by code point when a code repeats."""
    return lookup.groupBy(F.col("code").alias(key)).agg(F.min("description").alias(name))


def known_codes(lookup: DataFrame, key: str) -> DataFrame:
    return lookup.select(F.col("code").alias(key)).distinct()

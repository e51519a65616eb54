"""Records of ';'-separated files whose quoted fields may hold line breaks, read in parallel.

Spark splits a large text file between tasks at any line break, so a task can't
tell by itself whether its first line goes on with a quoted field. Here each
task counts the lines of its part that open or close one. The sums of the parts
before it say how a part begins, and so which lines are whole records; only the
lines of broken ones are put together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_PART = ["file", "part"]


def _turns(line: Column) -> Column:
    """Whether a line opens a quoted field that it doesn't close, or closes one that it didn't open.

    It then has an odd number of quotes, the first or last of which stands at
    an end of a field. A lone quote inside an unquoted field does neither.
    """
    single = F.regexp_replace(line, '""', "")
    opens = F.regexp_replace(single, '(^|;)"[^"]*"(?=;|\r?$)', "$1").rlike('(?s)(^|;)"[^"]*$')
    closes = single.rlike('(?s)^[^"]*"(;|\r?$)')
    odd = F.length(F.regexp_replace(line, '[^"]', "")) % 2 == 1
    return odd & (opens | closes)


def text_lines(spark: SparkSession, paths: list[str], encoding: str) -> DataFrame:
    """Lines with their file, part of it and order, and whether they ``turn`` the state of quoting."""
    raw = spark.read.option("lineSep", "\n").text(paths)
    lines = raw.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("at"),
        F.decode(F.col("value").cast("binary"), encoding).alias("line"),
    )
    return lines.withColumn("turn", _turns(F.col("line")).cast("int"))


def records(lines: DataFrame) -> DataFrame:
    """One row per record of ``text_lines``, as the text ``record``; blank lines between records are left out.

    A quoted field that is never closed fails the read.
    """
    turns = lines.groupBy(*_PART).agg(F.sum("turn").alias("turns"))
    earlier_parts = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = turns.select(*_PART, F.coalesce(F.sum("turns").over(earlier_parts), F.lit(0)).alias("before_part"))
    earlier_lines = Window.partitionBy(*_PART).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    counted = lines.withColumn("before_line", F.coalesce(F.sum("turn").over(earlier_lines), F.lit(0)))
    placed = counted.join(parts, _PART).withColumn("before", F.col("before_part") + F.col("before_line"))

    whole = (F.col("before") % 2 == 0) & (F.col("turn") == 0)
    broken = placed.filter(~whole).groupBy("file", F.floor(F.col("before") / 2).alias("number"))
    joined = broken.agg(F.sum("turn").alias("turns"), F.array_sort(F.collect_list(F.struct("part", "at", "line"))).alias("lines"))
    text = F.array_join(F.col("lines.line"), "\n")
    unclosed = F.raise_error(F.concat(F.lit("a quoted field is never closed: "), F.substring(text, 1, 200)))
    joined = joined.select(F.when(F.col("turns") == 2, text).otherwise(unclosed).alias("record"))
    single = placed.filter(whole).select(F.col("line").alias("record"))
    return single.unionByName(joined).select(F.regexp_replace("record", "\r$", "").alias("record")).filter("record != ''")

"""Audit downloaded registry archives.

Each archive must be a complete ZIP whose every member decompresses and
matches its stored CRC-32. The check runs on executors as a vectorised
pandas UDF over the archive bytes; only the per-file status comes back.
"""

from __future__ import annotations

from typing import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

def _make_zip_check():
    """Build the check inside a closure so it ships to executors by value.

    Executors then need only the standard library, not this package.
    """

    def zip_is_sound(content) -> bool:
        """True when ``content`` is a ZIP whose members all decompress with a matching CRC."""
        import io
        import zipfile
        import zlib

        if not content:
            return False
        try:
            with zipfile.ZipFile(io.BytesIO(bytes(content))) as archive:
                for info in archive.infolist():
                    with archive.open(info) as member:
                        while member.read(1 << 20):
                            pass
            return True
        except (zipfile.BadZipFile, zlib.error, EOFError, OSError, ValueError, NotImplementedError, RuntimeError):
            return False

    return zip_is_sound


zip_is_sound = _make_zip_check()


def _status_udf():
    check = _make_zip_check()

    def status(content: pd.Series) -> pd.Series:
        return content.map(lambda b: "ok" if check(b) else "corrupt")

    return F.pandas_udf(status, T.StringType())


def read_archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Archives in a folder as (file_name, content, modified_at) rows."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(folder)
    return files.select(
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
        "content",
        F.col("modificationTime").alias("modified_at"),
    )


def expected_archives(lots: int = 10) -> list:
    """Archive names the registry publishes: ten lots per entity plus three lookups."""
    names = []
    for entity in ("Companies", "Branches", "Partners"):
        names += [f"{entity}{i}.zip" for i in range(lots)]
    return names + ["Activities.zip", "Municipalities.zip", "LegalNatures.zip"]


def audit_archives(archives: DataFrame, expected: Iterable[str]) -> DataFrame:
    """One row per expected archive: 'ok', 'corrupt' or 'missing'.

    Names match exactly (case matters). Files nobody expects are not
    reported. The expected list is a small parameter joined by broadcast;
    archive contents are checked where they are read.
    """
    spark = archives.sparkSession
    wanted = spark.createDataFrame([(n,) for n in expected], "file_name string")
    checked = archives.select("file_name", _status_udf()("content").alias("status"))
    joined = wanted.join(F.broadcast(checked.join(F.broadcast(wanted), on="file_name", how="left_semi")), on="file_name", how="left")
    return joined.select("file_name", F.coalesce("status", F.lit("missing")).alias("status"))


def archives_to_refetch(archives: DataFrame, expected: Iterable[str]) -> DataFrame:
    """Expected archives a resumed download must fetch again, with the reason."""
    audit = audit_archives(archives, expected)
    return audit.filter(F.col("status") != "ok").select("file_name", F.col("status").alias("reason"))

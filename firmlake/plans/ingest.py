"""Ingest raw extract files into the stored registry."""

from __future__ import annotations

from typing import Iterable, Optional

from pyspark.sql import DataFrame, SparkSession

from firmlake.plans.registry import registry_from_files, registry_from_tables
from firmlake.session import fresh_dir
from firmlake.sources.registry_store import read_registry, write_registry


def ingest_registry(
    spark: SparkSession,
    extract_dir: str,
    registry_dir: str,
    lots: Optional[Iterable[int]] = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read, clean and store every lot (or the chosen ``lots``) of the six extracts.

    Nothing is de-duplicated or dropped. A row too short for its layout or an
    unparseable share capital fails the job before the snapshot is marked
    complete, so readers keep the previous tables. Running it again after a
    stopped run, or twice, leaves current exactly the tables of one clean
    run, because every run stores a whole new snapshot. Returns
    (table, row_count) per stored table.
    """
    reg = registry_from_files(spark, extract_dir, lots=lots, multi_line=multi_line)
    return write_registry(reg, registry_dir)


def registry_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the cleaned registry to a fresh snapshot folder and read its companies back."""
    snapshot = fresh_dir(spark, "registry-snapshot")
    write_registry(registry_from_tables(spark, source_dir), snapshot)
    return read_registry(spark, snapshot).companies

"""The stored registry: six Parquet tables per load under one folder.

A load writes its tables to a folder of its own in the shared work folder, and
moves that folder into the registry only when all of it is written. So a
stopped load leaves nothing in the registry, whatever it got to; readers never
see half a load; and a rerun ends with exactly the new tables. Each load is a
``snapshot=<run id>`` folder with a ``_complete`` table that says when it was
finished, and readers take the newest. Nothing stored is overwritten or
deleted; pruning old snapshots is left to the storage retention policy.
"""

from __future__ import annotations

import time
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from firmlake.operators.name_index import read_name_index, write_name_index
from firmlake.plans.registry import Registry
from firmlake.schema import TABLE_NAMES, TABLE_SCHEMAS
from firmlake.session import fresh_dir

MARKER = "_complete"
MARKER_SCHEMA = "run_id string, completed_ns long"
NAMES = "company_names"


def new_run_id() -> str:
    """Sortable by time, unique across concurrent writers."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:12]


def snapshot_path(registry_dir: str, run_id: str) -> str:
    return f"{registry_dir.rstrip('/')}/snapshot={run_id}"


def table_path(snapshot_dir: str, table: str) -> str:
    return f"{snapshot_dir.rstrip('/')}/{table}"


def write_registry(reg: Registry, registry_dir: str) -> DataFrame:
    """Store the six tables, and an index of company names, as a new snapshot.

    Returns one row per table with the rows it now holds, counted as they are
    written. Entity tables are dealt out by ranges of the company id, so an id
    lookup opens few files. Spark goes through all rows to choose the ranges
    before it deals them out; meanwhile they are kept on the executors' disks,
    so that each table is read and cleaned once. The registry must be on the
    file system of ``spark.checkpoint.dir``, where the load is written first.
    """
    spark = reg.companies.sparkSession
    load = fresh_dir(spark, "registry-load")
    counts = []
    for name, df in reg.tables().items():
        counts.append((name, _write_table(df, table_path(load, name))))
    write_name_index(spark.read.schema(TABLE_SCHEMAS["companies"]).parquet(table_path(load, "companies")), table_path(load, NAMES))
    _publish(spark, load, registry_dir)
    return spark.createDataFrame(counts, "table string, row_count bigint")


def _write_table(df: DataFrame, path: str) -> int:
    """Write a table to a new folder, in order of its ids if it has them; returns the number of rows."""
    written = Observation()
    keys = [k for k in ("company_id", "branch_no") if k in df.columns]
    cached = df.storageLevel.useDisk or df.storageLevel.useMemory  # by the caller, and left as it is
    keep = bool(keys) and not cached
    if keep:
        df.persist(StorageLevel.DISK_ONLY)
    try:
        in_order = df.repartitionByRange(*keys).sortWithinPartitions(*keys) if keys else df
        in_order.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    finally:
        if keep:
            df.unpersist()
    return written.get["rows"]


def _publish(spark: SparkSession, load: str, registry_dir: str) -> None:
    """Mark a whole load complete and move its folder into the registry, in one step."""
    run_id = new_run_id()
    done = [(run_id, time.time_ns())]
    spark.createDataFrame(done, MARKER_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(f"{load}/{MARKER}")
    path = spark._jvm.org.apache.hadoop.fs.Path
    source, target = path(load), path(snapshot_path(registry_dir, run_id))
    files = source.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(target.getParent())
    if not files.rename(source, target):
        raise OSError(f"cannot move the finished load {load} to {target}")


def replace_table(df: DataFrame, table_dir: str) -> DataFrame:
    """Store ``df`` as the table's new content and read it back.

    Like the registry, the table is a series of snapshots: the new one takes
    the place of the last once it is whole, and nothing is deleted.
    """
    load = fresh_dir(df.sparkSession, "table-load")
    df.write.mode("errorifexists").parquet(table_path(load, "rows"))
    _publish(df.sparkSession, load, table_dir)
    return read_table(df.sparkSession, table_dir)


def read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current content of a table that ``replace_table`` stored."""
    return spark.read.parquet(table_path(current_snapshot(spark, table_dir), "rows"))


def current_snapshot(spark: SparkSession, registry_dir: str) -> str:
    """Folder of the snapshot that was completed last, whenever its load started."""
    markers = spark.read.schema(MARKER_SCHEMA).parquet(f"{registry_dir.rstrip('/')}/snapshot=*/{MARKER}")
    latest = markers.agg(F.max_by("run_id", F.struct("completed_ns", "run_id")).alias("run_id")).first()["run_id"]
    if latest is None:
        raise FileNotFoundError(f"no complete registry snapshot under {registry_dir}")
    return snapshot_path(registry_dir, latest)


def read_registry(spark: SparkSession, registry_dir: str) -> Registry:
    """Scan the current snapshot's tables with their fixed schemas."""
    snapshot = current_snapshot(spark, registry_dir)
    tables = {
        name: spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(snapshot, name))
        for name in TABLE_NAMES
    }
    return Registry(**tables, names=read_name_index(spark, table_path(snapshot, NAMES)))

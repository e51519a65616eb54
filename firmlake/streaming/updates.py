"""Company records that arrive after the last full load.

The current record of a company is the one of its highest lot, and of several
there the least. Choosing it from any parts of the data, in any order and with
any repeats, gives the same record. So each micro-batch only adds its own
records beside the stored table, readers choose among both, and a batch that
is written twice after a stop changes nothing. From time to time the arrived
records are folded into the table, which then starts a new snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firmlake.operators.cleaning import load_companies
from firmlake.sources.registry_store import read_table, replace_table

#: Number of the micro-batch that brought a record; the full load comes before all of them.
BATCH, FULL_LOAD = "arrived_in", -1


def _stored(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/stored"


def _arrived(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/arrived"


def _current(records: DataFrame) -> DataFrame:
    """One raw record per company, as the columns came; a partial aggregate, so repeats never gather."""
    fields = [c for c in records.columns if c not in ("lot", BATCH)]
    best = F.min(F.struct((-F.col("lot")).alias("age"), *fields, BATCH)).alias("r")
    picked = records.groupBy(F.col("company_id").alias("_id")).agg(best)
    return picked.select(*[F.col("r")[c].alias(c) for c in fields], (-F.col("r.age")).alias("lot"), F.col("r")[BATCH].alias(BATCH))


def store_companies(company_extract: DataFrame, table_dir: str) -> DataFrame:
    """Store the current record of every company, as the start for later updates."""
    return replace_table(_current(company_extract.withColumn(BATCH, F.lit(FULL_LOAD).cast("long"))), _stored(table_dir))


def start_company_merge(
    spark: SparkSession, updates_glob: str, table_dir: str, checkpoint_dir: str, available_now: bool = True, processing_time: str = "1 minute"
) -> StreamingQuery:
    """Take in arriving company records, Parquet files with the columns of the stored extract."""
    schema = read_table(spark, _stored(table_dir)).drop(BATCH).schema

    def add(batch: DataFrame, number: int) -> None:
        records = _current(batch.withColumn(BATCH, F.lit(number).cast("long")))
        records.write.mode("append").partitionBy(BATCH).parquet(_arrived(table_dir))

    writer = spark.readStream.schema(schema).parquet(updates_glob).writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def _merged(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stored records and those that arrived since.

    Batches arrive one after the other, so all before the newest one in the
    table were folded in whole; that one is read again, as it may have been
    folded while it was being written.
    """
    stored = read_table(spark, _stored(table_dir))
    newest = stored.agg(F.max(BATCH)).first()[0]
    path = spark._jvm.org.apache.hadoop.fs.Path(_arrived(table_dir))
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return stored
    schema = stored.schema
    arrived = spark.read.schema(schema).parquet(_arrived(table_dir)).filter(F.col(BATCH) >= (FULL_LOAD if newest is None else newest))
    return _current(stored.unionByName(arrived))


def fold_updates(spark: SparkSession, table_dir: str) -> None:
    """Store the merged records as the table's new snapshot."""
    replace_table(_merged(spark, table_dir), _stored(table_dir))


def current_companies(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every company's current record, cleaned, with the lot that it comes from."""
    return load_companies(_merged(spark, table_dir), keep_lot=True)

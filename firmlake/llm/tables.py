"""Batches of texts on executors, and tables that cut a job into steps."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from firmlake.session import fresh_dir

SLICE_BYTES = 4 << 20


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a step's result to the shared folder and read it back.

    Later steps then start from files that every executor can reach, so a
    lost executor costs only its own tasks. Nothing is deleted: the folder
    named by ``spark.checkpoint.dir`` is the cluster's to clean.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds a few megabytes of text, or a single longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = batch.column(column).cast(pa.large_string()).fill_null("")
        total = np.cumsum(pc.binary_length(sizes).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            done = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, done + SLICE_BYTES, "right")))
            yield batch.slice(at, to - at)
            at = to

"""From raw documents to a training corpus, in five stages.

Each stage takes (spark, docs, source_dir) and returns a DataFrame, which is
written as Parquet and read again as the next one's documents. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmlake.llm import queries, tables

STAGES = [
    ("quality rules", queries.keep_good_documents),
    ("near-duplicates", queries.drop_near_duplicates),
    ("benchmark decontamination", queries.drop_contaminated),
    ("source mix", queries.mix_sources),
    ("token files", queries.write_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs

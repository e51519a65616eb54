"""What loads leave in the registry's folder."""

import os
from dataclasses import replace
from glob import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from firmlake.operators.dossier import chosen_companies, dossiers
from firmlake.plans.registry import Registry, registry_from_tables
from firmlake.schema import TABLE_SCHEMAS
from firmlake.sources.registry_store import current_snapshot, read_registry, write_registry
from tests.conftest import data_root


def test_a_lookup_of_one_company_reads_one_part_of_each_table(spark, scratch_dir):
    company = lambda k: f"{k:08}"
    table = lambda name, row: spark.createDataFrame([row(k) for k in range(4000)], TABLE_SCHEMAS[name])
    lookup = spark.createDataFrame([("1", "one")], TABLE_SCHEMAS["activities"])
    reg = Registry(
        table("companies", lambda k: (company(k), f"NAME {k}", "1", None, 1.0, None, None)),
        table("branches", lambda k: (company(k), "0001", "00", None, "02", "1", None, "SP", "1")),
        table("partners", lambda k: (company(k), f"PARTNER {k}", "49")),
        lookup, lookup, lookup,
    )
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        write_registry(reg, scratch_dir)
    finally:
        spark.conf.unset(coalesce)
    stored = read_registry(spark, scratch_dir)

    chosen = chosen_companies(stored, [company(1234), company(1234), "", None])
    for name in ("companies", "branches", "partners"):
        ranges = []
        for path in glob(f"{current_snapshot(spark, scratch_dir)}/{name}/*.parquet"):
            meta = pq.read_metadata(path)
            ranges += [meta.row_group(k).column(0).statistics for k in range(meta.num_row_groups)]
        assert len(ranges) > 4 and sum(r.min <= company(1234) <= r.max for r in ranges) == 1
        plan = chosen.tables()[name]._jdf.queryExecution().executedPlan().toString()
        assert "PushedFilters: [IsNotNull(company_id), EqualTo(company_id,00001234)]" in plan
    found = dossiers(stored, [company(1234)]).collect()
    assert [(r.company_id, r.branch_count, r.partner_count) for r in found] == [(company(1234), 1, 1)]
    assert dossiers(stored, []).count() == 0


def test_a_load_works_out_each_row_once(spark, scratch_dir):
    reg = registry_from_tables(spark, f"{data_root()}/sf0.001")
    worked_out = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            worked_out.add(batch.num_rows)
            yield batch

    rows = {r["table"]: r["row_count"] for r in write_registry(replace(reg, branches=reg.branches.mapInArrow(counted, reg.branches.schema)), scratch_dir).collect()}
    assert worked_out.value == rows["branches"] == reg.branches.count() > 0


def test_empty_and_odd_tables_are_stored_and_cached_ones_stay_cached(spark, scratch_dir):
    empty = {name: spark.createDataFrame([], schema) for name, schema in TABLE_SCHEMAS.items()}
    assert {r["row_count"] for r in write_registry(Registry(**empty), f"{scratch_dir}/empty").collect()} == {0}

    partners = [("1", None, "49"), ("1", None, "49"), (None, "ANA", None), ("", "", "")]
    cached = spark.createDataFrame(partners, TABLE_SCHEMAS["partners"]).cache()
    try:
        rows = write_registry(Registry(**empty | {"partners": cached}), f"{scratch_dir}/odd").collect()
        assert {r["table"]: r["row_count"] for r in rows}["partners"] == 4
        assert cached.storageLevel.useMemory
    finally:
        cached.unpersist()
    stored = read_registry(spark, f"{scratch_dir}/odd").partners
    assert sorted(map(tuple, stored.collect()), key=repr) == sorted(partners, key=repr)

"""Quoted line breaks in files that several tasks read."""

import random
from collections import Counter

import pytest

from firmlake.sources.extracts import CSV_OPTIONS, ExtractLayout, read_extract

LAYOUT = ExtractLayout("TEST", {"a": 0, "b": 1, "c": 2})


@pytest.fixture()
def small_parts(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def _field(rng):
    parts = ["abc", "é ß", '""', ";", "\n", "\r\n", "\n\n", " ", "x;\ny", '""\n""', "123"]
    return '"' + "".join(rng.choices(parts, k=rng.randint(0, 5))) + '"'


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_equals_reading_each_file_in_one_piece(spark, scratch_dir, small_parts):
    rng = random.Random(31)
    paths = []
    for k in range(3):
        lines = [";".join([f'"{k}-{n}"', _field(rng), _field(rng), '"end"']) for n in range(400)]
        paths.append(f"{scratch_dir}/lot{k}.csv")
        with open(paths[-1], "wb") as out:
            out.write("\n".join(lines).encode("latin-1"))
    whole = spark.read.options(**CSV_OPTIONS).option("multiLine", True).csv(paths).select("_c0", "_c1", "_c2")
    split = read_extract(spark, paths, LAYOUT)
    assert _rows(split) == _rows(whole)
    assert split.count() == 1200
    assert spark.read.text(paths).rdd.getNumPartitions() > 20


def test_clean_files_and_lone_quotes(spark, scratch_dir, small_parts):
    with open(f"{scratch_dir}/plain.csv", "w", encoding="latin-1") as out:
        out.write("\n".join(f'{n};JOSÉ "ZE;"x"' for n in range(300)) + "\n")
    assert _rows(read_extract(spark, f"{scratch_dir}/plain.csv", LAYOUT)) == Counter((str(n), 'JOSÉ "ZE', "x") for n in range(300))


def test_unclosed_field_and_short_row_fail(spark, scratch_dir, small_parts):
    for name, text in {"open": '"1";"a";"b"\n"2";"a\n";"b"\n"3";"never closed', "short": '"1";"a\nb";"c"\n"2";"a"\n'}.items():
        with open(f"{scratch_dir}/{name}.csv", "w", encoding="latin-1") as out:
            out.write(text)
        with pytest.raises(Exception, match="never closed|fewer than 3 fields"):
            read_extract(spark, f"{scratch_dir}/{name}.csv", LAYOUT).collect()

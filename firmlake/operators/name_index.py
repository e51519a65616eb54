"""Companies in order of their names, so that a search by name reads a few of them.

The index is a table of all named companies, sorted by lower-cased name and cut
into blocks. Names that begin with a term stand together in it, so a plain
search finds its first block and reads on from there; however many companies
match, it reads no more than fill the result. Terms with wildcards look up
their rarest fragment among those of some thousand neighbouring names at a time.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Names in a block, and bytes of a fragment.
BLOCK, FRAGMENT = 256, 8
#: Share of all companies, and most names, that are searched for wildcard terms under one key.
MOST_OF_A_KEY, MOST_NAMES = 0.01, 1 << 17

COMPANY_COLUMNS = ["company_id", "legal_name", "legal_nature_code"]


@dataclass(frozen=True)
class NameIndex:
    """``rows`` by ``block`` and ``name_key``; ``parts`` has each file's number, first name and first block."""

    rows: DataFrame
    parts: DataFrame


def write_name_index(companies: DataFrame, path: str) -> NameIndex:
    """Sort the companies that have a name by it, and store them under ``path``."""
    named = companies.filter("legal_name is not null").select(F.lower("legal_name").alias("name_key"), *COMPANY_COLUMNS)
    order = ["name_key", *COMPANY_COLUMNS]
    place = F.monotonically_increasing_id()  # the part is in its upper bits, the row in the lower 33
    named.repartitionByRange(*order).sortWithinPartitions(*order).select(
        F.shiftright(place, 33).cast("int").alias("part"), place.bitwiseAND(F.lit((1 << 33) - 1)).alias("row"), *order
    ).write.parquet(f"{path}/rows")
    rows = companies.sparkSession.read.parquet(f"{path}/rows")
    # One row per file, so one task can number the blocks.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.min("name_key").alias("first_key"), F.ceil(F.count("part") / BLOCK).alias("blocks"))
    parts.select("part", "first_key", F.coalesce(F.sum("blocks").over(earlier), F.lit(0)).alias("first_block")).write.parquet(f"{path}/parts")
    return read_name_index(companies.sparkSession, path)


def read_name_index(spark: SparkSession, path: str) -> NameIndex:
    parts = spark.read.parquet(f"{path}/parts")
    rows = spark.read.parquet(f"{path}/rows").join(F.broadcast(parts.select("part", "first_block")), "part")
    block = F.col("first_block") + F.floor(F.col("row") / BLOCK)
    return NameIndex(rows.select("part", "row", block.alias("block"), "name_key", *COMPANY_COLUMNS), parts)


def name_order() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in ("name_key", *COMPANY_COLUMNS)]


def first_of_each(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """The first ``limit`` rows of each key by name; tasks leave out further ones before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*name_order()))
    return rows.withColumn("_rank", rank).filter(F.col("_rank") <= limit).drop("_rank")


def starting_with(index: NameIndex, name: str) -> DataFrame:
    """Companies whose name starts with a plain term, by a range that files and row groups are chosen by."""
    key = F.lower(F.lit(name))
    return index.rows.filter((F.col("name_key") >= key) & F.startswith(F.col("name_key"), key))


def _first_blocks(index: NameIndex, terms: DataFrame) -> DataFrame:
    """The last block that begins before each ``term``: the first name not below the term is there or opens the next."""
    first_keys = [r["first_key"] for r in index.parts.orderBy("part").select("first_key").collect()]
    part_ids = [r["part"] for r in index.parts.orderBy("part").select("part").collect()]
    before = F.size(F.filter(F.lit(first_keys), lambda k: k < F.col("term")))
    placed = terms.withColumn("part", F.element_at(F.lit(part_ids), F.greatest(before, F.lit(1))))
    opening = index.rows.filter(F.col("row") % BLOCK == 0).select("part", F.col("name_key").alias("at"), "block", F.lit(None).cast("string").alias("term"))
    both = opening.unionByName(placed.select("part", F.col("term").alias("at"), F.lit(None).cast("long").alias("block"), "term"))
    in_order = Window.partitionBy("part").orderBy("at", F.col("term").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("block", F.max("block").over(in_order)).filter("term is not null")
    starts = index.parts.select("part", "first_block")
    return found.join(F.broadcast(starts), "part").select("term", F.coalesce("block", "first_block").alias("block"))


def prefix_matches(index: NameIndex, terms: DataFrame, limit: int) -> DataFrame:
    """The first ``limit`` companies, by name, that start with each plain lower-cased ``term``.

    Each company has one key, its block, and each term reads the few blocks
    that can fill its result.
    """
    if index.parts.isEmpty():
        return index.rows.join(terms.filter("false"), F.lit(True))
    last = F.col("block") + ceil(limit / BLOCK)
    wanted = _first_blocks(index, terms).select("term", F.explode(F.sequence("block", last)).alias("block"))
    rows = index.rows.join(wanted, "block").filter(F.startswith(F.col("name_key"), F.col("term")))
    return first_of_each(rows, "term", limit)


def _plain_parts(term: str) -> set[bytes]:
    """What a matching name must hold: beginnings of fragments.

    A line feed stands before each name, so a term that begins with plain
    characters looks for them there only.
    """
    pieces = [piece.encode() for piece in ("\n" + term).replace("_", "%").split("%") if piece]
    return {piece[k : k + FRAGMENT] for piece in pieces for k in range(max(len(piece) - FRAGMENT, 0) + 1)}


def _as_numbers(fragments: bytes) -> np.ndarray:
    return np.frombuffer(fragments, ">u8").astype(np.uint64)


@lru_cache(1 << 16)
def _pattern(term: str) -> re.Pattern:
    """The pattern of a matching name: it takes the first place that fits after each '%'.

    It never tries another, as none would fit better.
    """
    first, *later = ["".join("." if c == "_" else re.escape(c) for c in piece) for piece in term.split("%")]
    return re.compile(first + "".join(f"(?>.*?{piece})" for piece in later if piece), re.DOTALL)


def _matches_in_order(names: list[str], terms: list[str], limit: int) -> tuple[list[int], list[int]]:
    """Places of terms and of the first ``limit`` names that match each, by a sorted list of all names' fragments."""
    lines = [b"\n" + name.encode() for name in names]
    text = np.frombuffer(b"".join(lines) + bytes(FRAGMENT - 1), np.uint8)
    fragments = np.lib.stride_tricks.sliding_window_view(text, FRAGMENT).copy().view(">u8").ravel().astype(np.uint64)
    order = np.argsort(fragments)
    fragments, holders = fragments[order], np.repeat(np.arange(len(lines)), [len(line) for line in lines])[order]

    wanted = [_plain_parts(term) for term in terms]
    parts = [part for of_term in wanted for part in of_term]
    begin = np.searchsorted(fragments, _as_numbers(b"".join(part.ljust(FRAGMENT, b"\0") for part in parts)))
    end = np.searchsorted(fragments, _as_numbers(b"".join(part.ljust(FRAGMENT, b"\xff") for part in parts)), "right")
    held = end - begin
    first = np.cumsum([0] + [len(of_term) for of_term in wanted])
    asked, found = [], []
    for k in np.flatnonzero(np.minimum.reduceat(held, first[:-1])):
        rarest = first[k] + np.argmin(held[first[k] : first[k + 1]])
        candidates = np.unique(holders[begin[rarest] : end[rarest]]).tolist()
        pattern = _pattern(terms[k])  # most terms have no candidates here, and need none
        matching = list(islice((n for n in candidates if pattern.match(names[n])), limit))
        asked += [k] * len(matching)
        found += matching
    return asked, found


def wildcard_matches(index: NameIndex, terms: DataFrame, limit: int) -> DataFrame:
    """The first ``limit`` companies, by name, that match each lower-cased ``term`` with '%' or '_' in it.

    Neighbouring blocks form runs, and each run looks up all terms. Only names
    that hold a term's rarest fragment in the run are compared with it, and
    only until they fill the result.
    """
    size = index.rows.agg(F.count("block").alias("names"), F.coalesce(F.max("block"), F.lit(0)).alias("last")).first()
    blocks = ceil(min(size["names"] * MOST_OF_A_KEY, MOST_NAMES) / BLOCK) or 1
    rows = index.rows.withColumn("run", F.floor(F.col("block") / blocks))
    asked = terms.select("term", F.explode(F.sequence(*[F.lit(run).cast("long") for run in (0, size["last"] // blocks)])).alias("run"))
    columns = ["name_key", *COMPANY_COLUMNS]

    def search(names: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if names.empty or wanted.empty:
            return pd.DataFrame(columns=["term", *columns])
        names = names.sort_values(["block", "row"])
        term, name = _matches_in_order(names["name_key"].tolist(), wanted["term"].tolist(), limit)
        found = names[columns].iloc[name]
        found.insert(0, "term", wanted["term"].to_numpy()[term])
        return found

    schema = ", ".join(f"{c} string" for c in ["term", *columns])
    found = rows.select("run", "block", "row", *columns).groupBy("run").cogroup(asked.groupBy("run")).applyInPandas(search, schema)
    return first_of_each(found, "term", limit)

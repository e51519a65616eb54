"""Mixing sources to target weights by systematic sampling.

Within a source, documents stand in order of size. Each is expected
``target / source size`` times in the mix; the running sum of these, plus one
offset per source, crosses an integer once per copy to emit. Sorted by size,
every stretch of the order gives its share, so a source's words come out
within about one long document of the target. Of sixteen evenly spaced offsets
with a random start, the one that comes nearest is used, which matters only
for sources of few documents.

The running sum is taken in two steps, since one source may hold most of the
corpus: documents are ranked inside small blocks, and only the blocks'
counts are summed along the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
#: No source gives more than this many times its own words.
MOST_COPIES = 3
#: Sources in order weigh 1, 2, 3, 1, 2, 3 and so on.
WEIGHTS = 3
#: Size classes per doubling of the size, and hashed blocks per class.
CLASSES, BLOCKS = 8, 1024
#: Offsets to choose from, evenly spaced from a random start.
OFFSETS = 16

#: Working columns, named so as not to meet those of the documents.
_KEY, _BLOCK, _SIZE, _RANK, _SHARE = "mixing_source", "mixing_block", "mixing_size", "mixing_rank", "mixing_share"


def n_words(text: Column) -> Column:
    """How many words a text has; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take from each source, from (source, source_size).

    Sources weigh 1, 2, 3, repeating, in code-point order with null last, and
    share the words of all by weight. None gives more than three times its
    size; what it can't give is shared by the others, again by weight. That
    has a closed form: with sources in order of ``cap / weight``, those before
    some turn give their cap, and the rest share one level per unit of weight.
    The windows hold one row per source, not per document.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sizes.select(
        "source",
        "source_size",
        ((F.row_number().over(in_order) - 1) % WEIGHTS + 1).cast("double").alias("weight"),
        (F.col("source_size") * float(MOST_COPIES)).alias("cap"),
    ).withColumn("full_at", F.col("cap") / F.col("weight"))
    by_turn = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_turn.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("cap").over(everything) / MOST_COPIES - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = sources.withColumn("turn", F.row_number().over(by_turn)).withColumn("level", left / sharing)
    settled = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("turn", "level"))).over(everything)["level"]
    return levels.select("source", "source_size", F.least("cap", settled * F.col("weight")).alias("target"))


def _in_blocks(docs: DataFrame, seed: int) -> DataFrame:
    """The documents with the source, block and size they are ordered by."""
    sized = docs.select("*", _source_key().alias(_KEY), n_words(F.col("text")).alias(_SIZE))
    size_class = F.floor(F.log2(F.col(_SIZE) + F.lit(1.0)) * CLASSES)
    block = size_class * BLOCKS + F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BLOCKS))
    return sized.withColumn(_BLOCK, F.coalesce(block, F.lit(0).cast("long")))


def _source_key() -> Column:
    """The source as a key that is never null, so that one shuffle serves the ranks and the join."""
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))


def _rank_in_block() -> Column:
    return F.row_number().over(Window.partitionBy(_KEY, _BLOCK).orderBy(_SIZE, "doc_id", F.xxhash64("text")))


def _crossings(offset: Column, expected: Column, place: Column) -> Column:
    """Integers that the running sum crosses at the document in this place (from 1)."""
    return F.floor(offset + expected * place) - F.floor(offset + expected * (place - 1))


def _plan(sizes: DataFrame, seed: int) -> DataFrame:
    """For each source and block: documents before it, target, expected copies and offset."""
    blocks = sizes.groupBy(_KEY, _BLOCK).agg(
        F.first("source").alias("source"), F.count(F.lit(1)).alias("rows"), F.sum(_SIZE).alias("words")
    )
    earlier = Window.partitionBy(_KEY).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(_KEY, _BLOCK, F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    targets = source_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")))
    expected = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    start = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / float(OFFSETS << 20)
    targets = targets.select(_source_key().alias(_KEY), "source_size", "target", expected.alias("expected"), start.alias("start"))
    placed = stored(starts.join(targets, _KEY), "mixing-blocks")

    offsets = [F.col("start") + k / OFFSETS for k in range(OFFSETS)]
    taken = [F.sum(F.col(_SIZE) * _crossings(o, F.col("expected"), F.col("before") + F.col(_RANK))).alias(f"taken_{k}") for k, o in enumerate(offsets)]
    sums = sizes.drop("source").join(placed, [_KEY, _BLOCK]).groupBy(_KEY, "start", "target").agg(*taken)
    misses = [F.struct(F.abs(F.col(f"taken_{k}") - F.col("target")), o.alias("offset")) for k, o in enumerate(offsets)]
    chosen = sums.select(_KEY, F.least(*misses)["offset"].alias("offset"))
    return placed.join(chosen, _KEY).select(_KEY, _BLOCK, F.struct("before", "source_size", "target", "expected", "offset").alias(_SHARE))


def sampled_copies(docs: DataFrame, into: str = "mix", seed: int = 0) -> DataFrame:
    """The documents and, in a struct column ``into``, how the mix takes each row.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns pass
    through. The struct holds ``size`` (words), ``source_size``, ``target``
    and ``copies`` (0 to 3). Repeated rows are sampled one by one. Null and
    empty texts have size 0 and change no total; a source of only such texts
    has target 0 and gives nothing. The same rows and seed give the same mix.
    """
    placed = _in_blocks(docs, seed)
    ranked = placed.withColumn(_RANK, _rank_in_block())
    plan = _plan(stored(ranked.select(_KEY, _BLOCK, _RANK, _SIZE, "source"), "mixing-sizes"), seed)
    share = F.col(_SHARE)
    copies = _crossings(share["offset"], share["expected"], share["before"] + F.col(_RANK))
    taken = F.struct(F.col(_SIZE).alias("size"), share["source_size"].alias("source_size"), share["target"].alias("target"), copies.alias("copies"))
    kept = [ranked[c] for c in docs.columns if c != into]
    return ranked.join(plan, [_KEY, _BLOCK]).select(*kept, taken.alias(into))


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: each row as often as it is taken, with the columns of ``docs``."""
    sampled = sampled_copies(docs, _SHARE, seed).filter(F.col(_SHARE)["copies"] > 0)
    copy = F.explode(F.array_repeat(F.lit(0), F.col(_SHARE)["copies"].cast("int")))
    return sampled.select(*docs.columns, copy.alias(_KEY)).select(*docs.columns)

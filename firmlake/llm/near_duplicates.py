"""Near-duplicate documents by circulant MinHash.

Two random permutations of a ring of 2**32 places give a whole signature:
the first places each shingle on the ring, the second, shifted round the ring
by k, ranks the places for coordinate k (Li and Li, "C-MinHash", ICML 2022).
Documents that agree in a band of coordinates are compared on their full
shingle sets, so a link is never a guess.

Texts with equal sets are one node from the start. A small bucket compares all
its members. The members of a large one, whose texts are copies of one another
or share a passage, are first compared with two centres: the member that sits
in the most and largest buckets, and the one with the least text of its own.
Where that leaves a large bucket in several groups, every pair of its members
from different groups that can still be alike is compared too. Such pairs are
found by their rarest shingles: two sets that overlap enough share one among
the first quarter of each (Xiao et al., "Efficient Similarity Joins for
Near-Duplicate Detection", WWW 2008).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.llm.tables import stored, text_slices
from firmlake.llm.words import NOT_SPACE, mix, run_hashes, word_hashes
from firmlake.operators.partner_graph import connected_components

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
#: 28 bands of 4 miss one pair in 40,000 at a similarity of exactly 0.75.
BANDS, ROWS = 28, 4
#: Buckets up to this size compare all pairs.
SMALL_BUCKET = 64
#: Parts in which the sets that hold one shingle are compared with the others.
BLOCKS = 16
_KEY = "near_duplicates_key"


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's distinct shingles, sorted; a text of fewer words has its whole sequence as one."""
    words, first = word_hashes(texts, NOT_SPACE)
    runs = run_hashes(words, size)
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= size:
            sets.append(np.unique(runs[a : b - size + 1]))
        else:
            sets.append(run_hashes(words[a:b], b - a) if b > a else runs[:0])
    return sets


def _second_permutation(place: np.ndarray) -> np.ndarray:
    """A fixed one-to-one scramble of the 2**32 places (the murmur3 finaliser)."""
    place = (place ^ (place >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    place = (place ^ (place >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    return place ^ (place >> np.uint32(16))


def signatures(sets: list[np.ndarray], length: int) -> np.ndarray:
    """Circulant MinHash signatures of non-empty sets, one row each."""
    first = np.cumsum([0] + [len(s) for s in sets[:-1]])
    places = mix(np.concatenate(sets)).astype(np.uint32)
    out = np.empty((len(sets), length), np.uint32)
    for k in range(length):
        out[:, k] = np.minimum.reduceat(_second_permutation(places + np.uint32(k)), first)
    return out


def _set_id(shingles: np.ndarray) -> int:
    """64-bit name of a shingle set; equal sets have equal names."""
    return int(mix(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64).view(np.int64))


def _band_keys(sets: list[np.ndarray]) -> np.ndarray:
    coordinates = signatures(sets, BANDS * ROWS).reshape(-1, BANDS, ROWS).astype(np.uint64)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), coordinates.shape[:2])
    for r in range(ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + coordinates[:, :, r])
    return key.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        sets = shingle_sets(batch.column("text"))
        full = [s for s in sets if len(s)]
        sizes = np.array([len(s) for s in sets])
        ids = np.zeros(len(sets), np.int64)
        keys = np.zeros((0, BANDS), np.int64)
        if full:
            ids[sizes > 0] = [_set_id(s) for s in full]
            keys = _band_keys(full)
        offsets = np.concatenate([[0], np.cumsum((sizes > 0) * BANDS)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, mask=sizes == 0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel()))],
            ["doc_id", "n_shingles", "set_id", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        sets = [s for s in shingle_sets(batch.column("text")) if len(s)]
        if sets:
            ids = [_set_id(s) for s in sets]
            offsets = np.cumsum([0] + [len(s) for s in sets]).astype(np.int32)
            shingles = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets).view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), shingles], ["set_id", "shingles"])


def shared_buckets(classes: DataFrame) -> DataFrame:
    """(band, set_id, n_shingles, members) of buckets with several sets, from (set_id, n_shingles, bands)."""
    keys = classes.select("set_id", "n_shingles", F.explode("bands").alias("band"))
    sizes = keys.groupBy("band").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    return keys.join(sizes, "band")


def candidate_pairs(shared: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, of set ids to compare first: all of small buckets, and large ones with their centres."""
    small = shared.filter(F.col("members") <= SMALL_BUCKET)
    other = small.select("band", F.col("set_id").alias("other"), F.col("n_shingles").alias("other_n"))
    within = small.join(other, "band").filter("set_id < other")

    large = shared.filter(F.col("members") > SMALL_BUCKET)
    standing = large.groupBy("set_id").agg(F.sum("members").alias("standing"))
    centres = large.join(standing, "set_id").groupBy("band").agg(
        F.max(F.struct("standing", "set_id", "n_shingles")).alias("top"), F.min(F.struct("n_shingles", "set_id")).alias("least")
    )
    both = F.array(*[F.struct(F.col(f"{c}.set_id").alias("other"), F.col(f"{c}.n_shingles").alias("other_n")) for c in ("top", "least")])
    to_centre = large.join(centres.select("band", F.inline(both)), "band").filter("set_id != other")

    both = within.select("set_id", "n_shingles", "other", "other_n").unionByName(to_centre.select("set_id", "n_shingles", "other", "other_n"))
    alike = 100 * F.least("n_shingles", "other_n") >= SIMILARITY_PERCENT * F.greatest("n_shingles", "other_n")
    return both.filter(alike).select(F.least("set_id", "other").alias("a"), F.greatest("set_id", "other").alias("b")).distinct()


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets overlap enough."""
    compared = pairs.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("of_a")), "a").join(
        sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("of_b")), "b"
    )
    both = F.size(F.array_intersect("of_a", "of_b"))
    return compared.filter(100 * both >= SIMILARITY_PERCENT * (F.size("of_a") + F.size("of_b") - both)).select("a", "b")


def pairs_between_groups(sets: DataFrame) -> DataFrame:
    """All pairs (a, b), a < b, of sets in different groups that can overlap enough, from (set_id, group, shingles).

    Each set's shingles are put in one order, rarest first. If ``place`` others
    come before the first one that two sets share, no more than the rest can
    overlap, which rules out most pairs that share only what many sets hold.
    """
    each = sets.select("set_id", F.explode("shingles").alias("shingle"))
    holders = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).filter("holders > 1")
    ordered = each.join(holders, "shingle").groupBy("set_id").agg(F.array_sort(F.collect_list(F.struct("holders", "shingle"))).alias("held"))
    placed = ordered.join(sets.select("set_id", "group", F.size("shingles").alias("n")), "set_id").select(
        "set_id", "group", "n", (F.col("n") - F.size("held")).alias("alone"), F.posexplode("held").alias("at", "one")
    )
    placed = placed.select("set_id", "group", "n", (F.col("alone") + F.col("at")).alias("place"), F.col("one.shingle").alias("shingle"))
    early = stored(placed.filter(100 * (F.col("n") - F.col("place")) >= SIMILARITY_PERCENT * F.col("n")), "duplicate-rare-shingles")

    nearest = early.groupBy("shingle").agg(F.min("place").alias("nearest"))
    able = early.join(nearest, "shingle").filter(100 * (F.col("n") - F.col("place")) >= SIMILARITY_PERCENT * (F.col("n") + F.col("nearest")))
    by_group = able.groupBy("shingle", "group").agg(F.count(F.lit(1)).alias("size"))
    main = by_group.groupBy("shingle").agg(F.max(F.struct("size", "group")).alias("main"), F.count(F.lit(1)).alias("groups")).filter("groups > 1")
    able = stored(able.join(main.select("shingle", F.col("main.group").alias("main")), "shingle"), "duplicate-rare-shingles")

    # Sets of a shingle's largest group are compared with the others' only.
    block = F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1)))
    outside = able.filter("group != main").select("shingle", "set_id", "group", "n", "place", block.alias("block"))
    other = able.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("set_id", "group", "n", "place")], F.pmod("set_id", F.lit(BLOCKS)).cast("int").alias("block"))
    most = F.least(F.col("n") - F.col("place"), F.col("other_n") - F.col("other_place"))
    possible = (100 + SIMILARITY_PERCENT) * most >= SIMILARITY_PERCENT * (F.col("n") + F.col("other_n"))
    pairs = outside.join(other, ["shingle", "block"]).filter((F.col("group") != F.col("other_group")) & possible)
    return pairs.select(F.least("set_id", "other_set_id").alias("a"), F.greatest("set_id", "other_set_id").alias("b")).distinct()


def _grouped(shared: DataFrame, pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(set_id, group) of every set that is linked with another."""
    named = lambda links: connected_components(links, "a", "b").select(F.col("node").alias("set_id"), F.col("component").alias("group"))
    groups = stored(named(_links(pairs, sets)), "duplicate-groups")

    large = shared.filter(F.col("members") > SMALL_BUCKET).select("band", "set_id").join(groups, "set_id", "left")
    large = large.withColumn("group", F.coalesce("group", "set_id"))
    split = large.groupBy("band").agg(F.min("group").alias("one"), F.max("group").alias("another")).filter("one != another")
    apart = stored(large.join(split, "band", "left_semi").select("set_id", "group").distinct(), "duplicate-groups-apart")
    between = stored(pairs_between_groups(sets.join(apart, "set_id")), "duplicate-pairs")

    of = lambda side: apart.select(F.col("set_id").alias(side), F.col("group").alias(f"group_{side}"))
    joined = _links(between, sets).join(of("a"), "a").join(of("b"), "b").select(F.col("group_a").alias("a"), F.col("group_b").alias("b"))
    wider = stored(named(joined).select(F.col("set_id").alias("group"), F.col("group").alias("wider")), "duplicate-groups")
    alone = wider.select(F.col("group").alias("set_id"), "group")
    return groups.unionByName(alone).distinct().join(wider, "group", "left").select("set_id", F.coalesce("wider", "group").alias("group"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Each document's group of near-duplicates.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Texts are
    lower-cased (A-Z) and cut at white space. Two documents are linked when
    their sets of distinct 5-word shingles overlap by at least 75% of their
    union, and a group is everything reachable through links. Returns one row
    per input row:

    - ``n_shingles``: size of the set; a text of one to four words has one
      shingle, a null or blank text has none and is linked with nothing.
    - ``component_id``: the smallest ``doc_id`` of the group.
    - ``kept``: whether the document is that one. Rows repeated under one
      ``doc_id`` are judged alike; a null ``doc_id`` is kept only if its
      group has no other.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketch = stored(docs.mapInArrow(_sketch, "doc_id long, n_shingles long, set_id long, bands array<long>"), "duplicate-sketches")
    classes = sketch.filter("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")
    )
    shared = stored(shared_buckets(classes), "duplicate-buckets")
    pairs = stored(candidate_pairs(shared), "duplicate-pairs")

    large = shared.filter(F.col("members") > SMALL_BUCKET).select("set_id")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).unionByName(large).distinct()
    members = sketch.select("doc_id", "set_id").join(wanted, "set_id", "left_semi")
    holders = stored(members.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct(), "duplicate-holders")
    sets = docs.join(holders, docs.doc_id.eqNullSafe(holders.doc_id), "left_semi").mapInArrow(_sets, "set_id long, shingles array<long>")
    sets = stored(sets.join(wanted, "set_id", "left_semi").dropDuplicates(["set_id"]), "duplicate-sets")

    groups = _grouped(shared, pairs, sets)
    firsts = sketch.filter("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    grouped = firsts.join(groups, "set_id", "left").withColumn("group", F.coalesce("group", "set_id"))
    smallest = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    labels = grouped.join(smallest, "group").select("set_id", "component_id")
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (
        sketch.select("doc_id", "n_shingles", "set_id")
        .join(labels, "set_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without their near-duplicates, columns as they came.

    Of each group, the row with the smallest ``doc_id`` stays; rows that
    repeat both its ``doc_id`` and its text stay once. A null ``doc_id``
    stays only if its group has no other.
    """
    absent = F.lit(-(1 << 63))
    kept = near_duplicate_groups(docs).filter("kept").select(F.coalesce("doc_id", absent).alias(_KEY)).distinct()
    keyed = docs.withColumn(_KEY, F.coalesce(F.col("doc_id").cast("long"), absent))
    return keyed.join(kept, _KEY, "left_semi").dropDuplicates([_KEY, "text"]).select(*docs.columns)

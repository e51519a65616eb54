"""Benchmark passages in training documents, found by winnowing.

A text is reduced to fingerprints: of every few consecutive k-grams, the
smallest hash. Two texts that share a long enough run of words share all the
k-grams of one such window, hence its smallest hash, so joining fingerprints
finds every shared run (Schleimer, Wilkerson and Aiken, "Winnowing", SIGMOD
2003). Documents that share a fingerprint with an item are then compared word
by word, which extends each hit and drops chance ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.llm.tables import stored, text_slices
from firmlake.llm.words import LETTERS_AND_DIGITS, mix, run_hashes, word_hashes

#: Consecutive words that make an overlap; a shorter item counts as a whole.
SPAN_WORDS = 13
#: A document is contaminated if at least one word in so many is hit.
HIT_SHARE = 20

_ITEMS = "array<struct<item_id string, text string>>"


def fingerprints(words: np.ndarray, span: int) -> np.ndarray:
    """Winnowed hashes of one text; any two texts that share ``span`` words share one.

    With k-grams of half the span, each window of ``span - k + 1`` of them
    keeps its smallest hash.
    """
    k = span // 2 + 1 if span > 2 else 1
    width = span - k + 1
    grams = mix(run_hashes(words, k) + np.uint64(span))
    if len(grams) < width:
        return grams[:0]
    return np.unique(np.lib.stride_tricks.sliding_window_view(grams, width).min(axis=1))


def _fingerprinted(spans: list[int], id_type: str, own_span: bool):
    """Mapper from (id, text) to the id, the number of words and the text's fingerprints.

    With ``own_span`` a text shorter than the longest span is taken as one run
    of its own length; documents are taken at every length in ``spans``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, first = word_hashes(batch.column("text"), LETTERS_AND_DIGITS)
            found = []
            for a, b in zip(first[:-1], first[1:]):
                lengths = [min(SPAN_WORDS, b - a)] if own_span and b > a else [s for s in spans if s <= b - a]
                prints = [fingerprints(words[a:b], int(s)) for s in lengths]
                found.append(np.concatenate(prints) if prints else words[:0])
            offsets = np.cumsum([0] + [len(x) for x in found]).astype(np.int32)
            hashes = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.diff(first), pa.int64()), hashes], ["id", "n_words", "prints"])

    return run, f"id {id_type}, n_words long, prints array<long>"


def _windows(words: np.ndarray) -> tuple[int, np.ndarray]:
    length = min(SPAN_WORDS, len(words))
    return length, run_hashes(words, length) if length else words[:0]


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the words of each document that lie in a window of its candidate items."""
    for batch in text_slices(batches):
        words, first = word_hashes(batch.column("text"), LETTERS_AND_DIGITS)
        hits, n_items, digests, nameless = [], [], [], []
        ids = batch.column("doc_id")
        for row, items in enumerate(batch.column("items").to_pylist()):
            own = words[first[row] : first[row + 1]]
            hit = np.zeros(len(own) + 1, np.int64)
            held = []
            runs: dict[int, np.ndarray] = {}
            if items:
                theirs, start = word_hashes(pa.array([i["text"] for i in items], pa.string()), LETTERS_AND_DIGITS)
                for item, a, b in zip(items, start[:-1], start[1:]):
                    length, windows = _windows(theirs[a:b])
                    if not length or length > len(own):
                        continue
                    if length not in runs:
                        runs[length] = run_hashes(own, length)
                    at = np.flatnonzero(np.isin(runs[length], windows))
                    if len(at):
                        held.append(item["item_id"])
                        np.add.at(hit, at, 1)
                        np.add.at(hit, at + length, -1)
            hits.append(int((np.cumsum(hit) > 0).sum()))
            n_items.append(len(held))
            nameless.append(hashlib.sha256(batch.column("text")[row].as_py().encode()).hexdigest() if held and not ids[row].is_valid else None)
            digests.append(hashlib.sha256(",".join(sorted(i or "" for i in held)).encode()).hexdigest())
        columns = [batch.column("doc_id"), pa.array(np.diff(first), pa.int64()), pa.array(hits, pa.int64()), pa.array(n_items, pa.int64()), pa.array(digests), pa.array(nameless, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "text_sha256"])


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document is benchmark text.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. Texts are lower-cased (A-Z) and cut into runs of letters, digits
    and characters beyond ASCII. An item matches where 13 of its consecutive
    words occur in the document, or all its words if it has fewer. Returns one
    row per input row:

    - ``n_words``, and ``n_hit``: words inside any match.
    - ``n_items`` with a match, and ``items_sha256`` of their ids, sorted as
      strings and joined by commas.
    - ``contaminated``: whether at least one word in 20 is hit.

    Null and empty texts have no words and match nothing. Items repeated in
    full count once; one id with several texts counts once per text.
    """
    return _overlap(docs, benchmark).drop("text_sha256")


def _overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``benchmark_overlap`` with ``text_sha256``, which names matching texts that have no ``doc_id``."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")).filter("text is not null").distinct()
    items = items.withColumn("item", F.xxhash64("item_id", "text", F.col("item_id").isNull()))

    mapper, schema = _fingerprinted([], "long", own_span=True)
    printed = stored(items.select(F.col("item").alias("id"), "text").mapInArrow(mapper, schema), "benchmark-prints")
    lengths = printed.filter("n_words > 0").select(F.least("n_words", F.lit(SPAN_WORDS)).alias("n")).distinct()
    spans = sorted(int(r.n) for r in lengths.collect())
    tests = stored(printed.select(F.col("id").alias("item"), F.explode("prints").alias("print")), "benchmark-prints")

    mapper, schema = _fingerprinted(spans, "long", own_span=False)
    own = docs.select(F.col("doc_id").alias("id"), "text").mapInArrow(mapper, schema).select(F.col("id").alias("doc_id"), F.explode("prints").alias("print"))
    # Texts of items are only fetched for the documents that may hold them.
    pairs = own.join(tests, "print").select("doc_id", "item").distinct()
    shared = pairs.join(items, "item").groupBy("doc_id").agg(F.collect_set(F.struct("item_id", "text")).cast(_ITEMS).alias("items"))
    candidates = stored(shared.withColumnRenamed("doc_id", "held_by"), "benchmark-candidates")

    compared = docs.join(candidates, docs.doc_id.eqNullSafe(candidates.held_by), "left").select("doc_id", "text", "items")
    result = compared.mapInArrow(_extended, "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, text_sha256 string")
    return result.withColumn("contaminated", (F.col("n_hit") > 0) & (HIT_SHARE * F.col("n_hit") >= F.col("n_words")))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, columns as they came.

    All rows under a ``doc_id`` go if one of them is contaminated; rows with
    a null ``doc_id`` are each judged by their own text.
    """
    found = _overlap(docs, benchmark).filter("contaminated").select(F.col("doc_id").alias("contaminated_id"), "text_sha256").distinct()
    found = stored(found, "benchmark-contaminated")
    own = F.when(docs.doc_id.isNull(), F.sha2(docs.text.cast("string").cast("binary"), 256))
    return docs.join(found, docs.doc_id.eqNullSafe(found.contaminated_id) & own.eqNullSafe(found.text_sha256), "left_anti")

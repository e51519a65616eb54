"""Passages that occur in several documents, by content-defined chunks.

A gear hash rolls over each text (Xia et al., "FastCDC", USENIX ATC 2016):
every byte shifts it and adds a random number, so its low bits depend on the
last few bytes alone. A chunk begins at the word with the smallest hash of
every few consecutive ones. Two texts that share a run of words choose the same
places in it, so a long enough run always holds whole chunks, and an insertion
moves none but those around it. Chunks with equal digests in different
documents are repeats; neighbouring ones join into passages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.llm.tables import stored, text_slices
from firmlake.llm.words import NOT_SPACE, text_bytes, word_spans

#: A chunk begins in every so many consecutive words.
WINDOW_WORDS = 15
#: Bits of the gear hash that are compared, and so the bytes that they depend on.
GEAR_BITS = 16
#: Fewest words of a repeated passage. A shared run loses less than a window at
#: each end, whose chunks also hold other text, so 50 words show as 16 or more.
FEWEST_WORDS = 16

_GEAR = np.random.default_rng(0).integers(0, 1 << GEAR_BITS, 256, np.uint32)

_CHUNKS = "doc_id long, text_id long, digest binary, start int, end int, first_word int, last_word int"


def gear_hashes(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The rolling hash that the bytes before each place leave; places are above ``GEAR_BITS``."""
    total = np.zeros(len(places), np.uint32)
    for shift in range(GEAR_BITS):
        total += _GEAR[data[places - 1 - shift]] << np.uint32(shift)
    return total & np.uint32((1 << GEAR_BITS) - 1)


def cut_places(data: np.ndarray) -> np.ndarray:
    """Places in one text's bytes where a chunk ends and the next begins, all at starts of words."""
    starts, _ = word_spans(data, np.array([0, len(data)]), NOT_SPACE)
    starts = starts[starts > GEAR_BITS]
    if len(starts) < WINDOW_WORDS:
        return np.zeros(0, np.int64)
    # Of equal hashes the last counts, whatever comes before the window.
    windows = np.lib.stride_tricks.sliding_window_view(gear_hashes(data, starts)[::-1], WINDOW_WORDS)
    return starts[np.unique(len(starts) - 1 - (np.arange(len(windows)) + windows.argmin(axis=1)))]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        raw, first = text_bytes(batch.column("text"))
        rows: list[tuple] = []
        for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), first[:-1], first[1:]):
            data = raw[a:b]
            if not len(data):
                continue
            inside = NOT_SPACE[data]
            words = np.cumsum(inside & ~np.concatenate([[False], inside[:-1]]))
            points = np.cumsum((data & 0xC0) != 0x80)
            ends = np.append(cut_places(data), len(data))
            starts = np.concatenate([[0], ends[:-1]])
            content = data.tobytes()
            text_id = int.from_bytes(hashlib.blake2b(content, digest_size=8).digest(), "little", signed=True)
            digests = [hashlib.blake2b(content[s:e], digest_size=16).digest() for s, e in zip(starts.tolist(), ends.tolist())]
            count = lambda total, at: np.where(at > 0, total[at - 1], 0).tolist()
            rows += zip([doc_id] * len(ends), [text_id] * len(ends), digests, count(points, starts), count(points, ends), count(words, starts), count(words, ends))
        if rows:
            schema = pa.schema([("doc_id", pa.int64()), ("text_id", pa.int64()), ("digest", pa.binary()), *((n, pa.int32()) for n in ("start", "end", "first_word", "last_word"))])
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _joined(chunks: Column) -> Column:
    """Runs of neighbouring chunks, from a text's repeated chunks in order."""
    opens = F.filter(chunks, lambda c, i: ~F.coalesce(F.get(chunks, i - 1)["end"] == c["start"], F.lit(False)))
    closes = F.filter(chunks, lambda c, i: ~F.coalesce(F.get(chunks, i + 1)["start"] == c["end"], F.lit(False)))
    span = lambda o, c: F.struct(
        o["start"].alias("start"), c["end"].alias("end"), (c["last_word"] - o["first_word"]).alias("n_words"), o["first_id"].alias("first_doc_id")
    )
    return F.filter(F.zip_with(opens, closes, span), lambda s: s["n_words"] >= FEWEST_WORDS)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents that hold passages of other documents, and where.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    one row for each such document, the first holder included: ``doc_id``,
    ``n_passages``, ``repeated_chars`` and ``passages``, an array of ``start``
    and ``end`` (code points, end exclusive), ``n_words`` and
    ``first_doc_id``, the smallest id that holds the passage's beginning.
    Documents without repeats, null and empty texts give no row. Rows repeated
    under one ``doc_id`` are one document, so they don't repeat each other;
    rows with a null ``doc_id`` only show passages that documents with ids share.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    chunks = stored(docs.mapInArrow(_chunks, _CHUNKS), "passage-chunks")
    holders = chunks.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    # Stored, so that the join can spread a digest that very many documents hold.
    repeated = stored(holders.filter("first_id != last_id").select("digest", "first_id"), "repeated-chunks")
    places = F.struct("start", "end", "first_word", "last_word", "first_id")
    found = chunks.join(repeated, "digest").groupBy("doc_id", "text_id").agg(F.array_sort(F.collect_set(places)).alias("chunks"))
    passages = found.select("doc_id", F.element_at(F.transform(F.array("chunks"), _joined), 1).alias("passages"))
    chars = F.aggregate("passages", F.lit(0).cast("long"), lambda total, p: total + p["end"] - p["start"])
    return passages.filter(F.size("passages") > 0).select("doc_id", F.size("passages").alias("n_passages"), chars.alias("repeated_chars"), "passages")

"""Exact ranked search of documents by shared terms, in ball trees.

A document's score for a query is an inner product: how often the query holds
each term, times what the document has to offer for it. So documents are
sparse vectors. Each task files its documents in trees of balls, a centre and
the radius around all members, and searches the most promising ball first
(Ram and Gray, KDD 2012). No member's product exceeds the centre's by more
than query length times radius. Balls that cannot reach the best scores found
so far are left out; in the others every document is scored in integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlake.llm.tables import stored, text_slices
from firmlake.llm.words import LETTERS_AND_DIGITS, word_hashes

BEST = 20
#: Queries are searched in blocks of about this many terms, so that what each task holds is bounded.
BLOCK_TERMS = 2_000_000
#: Entries of one tree's documents, and documents of its smallest balls.
TREE_ENTRIES, LEAF = 4_000_000, 256
#: More than all rounding of a bound in doubles, which has far fewer than 2**20 steps.
_SLACK = 1.0 + 2.0**-30


@dataclass(frozen=True)
class Vectors:
    """Sparse rows: entries of row i are at ``first[i]`` to ``first[i + 1]``."""

    first: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    def rows(self, chosen: np.ndarray) -> Vectors:
        sizes = np.diff(self.first)[chosen]
        first = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(first[-1]) + np.repeat(self.first[chosen] - first[:-1], sizes)
        return Vectors(first, self.terms[at], self.values[at])

    def products(self, dense: np.ndarray) -> np.ndarray:
        """Inner product of each row with a dense vector, in the type of both."""
        total = np.concatenate([[0], np.cumsum(self.values * dense[self.terms])])
        return total[self.first[1:]] - total[self.first[:-1]]


@dataclass(frozen=True)
class Entries:
    """The entries of a few documents in order of their terms; ``rows`` numbers the documents."""

    terms: np.ndarray
    rows: np.ndarray
    values: np.ndarray

    def scores(self, terms: np.ndarray, counts: np.ndarray, documents: int) -> np.ndarray:
        """Exact integer product of each document with a query."""
        low, high = np.searchsorted(self.terms, terms), np.searchsorted(self.terms, terms, "right")
        sizes = high - low
        at = np.arange(sizes.sum()) + np.repeat(low - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
        out = np.zeros(documents, np.int64)
        np.add.at(out, self.rows[at], self.values[at] * np.repeat(counts, sizes))
        return out


@dataclass(frozen=True)
class Ball:
    """Centre (terms and values), radius, and either two smaller balls or the member rows."""

    terms: np.ndarray
    values: np.ndarray
    radius: float
    parts: tuple[Ball, Ball] | None
    members: np.ndarray
    entries: Entries | None


def ball_tree(vectors: Vectors, members: np.ndarray, width: int) -> Ball:
    """Split documents by which of two distant ones they are nearer to, down to small balls.

    Halves are of equal size, so copies of one document don't deepen the tree.
    """
    own = vectors.rows(members)
    values = own.values.astype(np.float64)
    centre = np.bincount(own.terms, values, width) / max(len(members), 1)
    floats = Vectors(own.first, own.terms, values)
    squares = Vectors(own.first, own.terms, values * values).products(np.ones(width))
    distance = np.maximum(squares - 2.0 * floats.products(centre) + centre @ centre, 0.0)
    # The squares may cancel; their size bounds what rounding took.
    radius = float(np.sqrt((distance + 2.0**-30 * (squares + centre @ centre)).max(initial=0.0)))
    held = np.flatnonzero(centre)
    if len(members) <= LEAF:
        return Ball(held, centre[held], radius, None, members, _by_term(own))
    pivots = []
    away = distance
    for _ in range(2):
        k = int(np.argmax(away))
        pivot = np.zeros(width)
        pivot[own.terms[own.first[k] : own.first[k + 1]]] = values[own.first[k] : own.first[k + 1]]
        pivots.append(pivot)
        away = squares - 2.0 * floats.products(pivot)
    order = np.argsort(floats.products(pivots[0] - pivots[1]), kind="stable")
    half = len(members) // 2
    parts = tuple(ball_tree(vectors, members[side], width) for side in (order[:half], order[half:]))
    return Ball(held, centre[held], radius, parts, members, None)


def _by_term(vectors: Vectors) -> Entries:
    order = np.argsort(vectors.terms, kind="stable")
    row = np.repeat(np.arange(len(vectors)), np.diff(vectors.first))
    return Entries(vectors.terms[order], row[order], vectors.values[order])


@dataclass
class Query:
    """A query's terms and counts, and the best (score, -document id) pairs so far."""

    terms: np.ndarray
    counts: np.ndarray
    best: list[tuple[int, int]]

    def least(self, limit: int) -> int:
        return self.best[-1][0] if len(self.best) == limit else 1


def search(tree: Ball, ids: np.ndarray, query: Query, width: int, limit: int = BEST) -> None:
    """Add to a query's best documents those of a tree, by score and then by the lowest id."""
    length = float(np.sqrt((query.counts.astype(np.float64) ** 2).sum()))
    dense = np.zeros(width)
    dense[query.terms] = query.counts

    def bound(ball: Ball) -> float:
        return (float(ball.values @ dense[ball.terms]) + length * ball.radius) * _SLACK

    waiting = [(-bound(tree), 0, tree)]
    made = 1
    while waiting:
        most, _, ball = heappop(waiting)
        if -most < query.least(limit):
            return
        if ball.parts:
            for part in ball.parts:
                heappush(waiting, (-bound(part), made, part))
                made += 1
            continue
        scores = ball.entries.scores(query.terms, query.counts, len(ball.members))
        good = np.flatnonzero(scores >= query.least(limit))
        if len(good):
            found = zip(scores[good].tolist(), (-ids[ball.members[good]]).tolist())
            query.best = sorted([*query.best, *found], reverse=True)[:limit]


def _term_counts(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document's number of terms, and how often it holds each term of the queries."""
    for batch in text_slices(batches):
        words, first = word_hashes(batch.column("text"), LETTERS_AND_DIGITS)
        n = np.diff(first)
        place = np.minimum(np.searchsorted(vocabulary, words), max(len(vocabulary) - 1, 0))
        known = np.flatnonzero(vocabulary[place] == words) if len(vocabulary) else np.zeros(0, np.int64)
        row = np.repeat(np.arange(len(n)), n)[known]
        key, times = np.unique(row * max(len(vocabulary), 1) + place[known], return_counts=True)
        offsets = np.searchsorted(key, np.arange(len(n) + 1) * max(len(vocabulary), 1)).astype(np.int32)
        lists = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(x.astype(np.int32))) for x in (key % max(len(vocabulary), 1), times)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n), *lists], ["doc_id", "n", "terms", "times"])


def _holders(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """How many documents hold each term."""
    total = np.zeros(size, np.int64)
    for batch in batches:
        total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=size)
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "df"])


def term_weights(df: np.ndarray, documents: int) -> np.ndarray:
    """A term's weight by how many of the documents hold it: rarer terms weigh more."""
    return np.floor(1000.0 * np.log((2.0 * documents + 2.0) / (2.0 * df + 1.0))).astype(np.int64)


def offers(times: np.ndarray, n: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """What a term held ``times`` times adds in a text of ``n`` terms: less and less, and less in long texts."""
    length = 75 + (25 * n * documents) // max(all_terms, 1)
    return (1_000_000_000 * times) // (1000 * times + 12 * length)


def _search_block(docs: DataFrame, items: DataFrame, limit: int) -> DataFrame:
    """The best documents of each task for each query of one block."""
    texts = items.toArrow()
    words, first = word_hashes(texts["text"], LETTERS_AND_DIGITS)
    item_ids = texts["item_id"].to_pylist()
    vocabulary = np.unique(words)
    size = len(vocabulary)
    place = np.searchsorted(vocabulary, words)
    queries = [np.unique(place[a:b], return_counts=True) for a, b in zip(first[:-1], first[1:])]

    schema = "doc_id long, n long, terms array<int>, times array<int>"
    counted = stored(docs.mapInArrow(lambda batches: _term_counts(batches, vocabulary), schema), "term-counts")
    total = counted.filter("n > 0").agg(F.count("n").alias("documents"), F.sum("n").alias("terms")).first()
    documents, all_terms = total["documents"], total["terms"] or 0
    held = counted.select("terms").mapInArrow(lambda batches: _holders(batches, size), "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).toArrow()
    df = np.zeros(size, np.int64)
    df[held["term"].to_numpy()] = held["df"].to_numpy()
    weights = term_weights(df, documents)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = [Query(terms, counts.astype(np.int64), []) for terms, counts in queries]
        waiting: list[tuple] = []

        def search_waiting() -> None:
            ids, n, sizes, terms, times = (np.concatenate(x) for x in zip(*waiting))
            values = weights[terms] * offers(times.astype(np.int64), np.repeat(n, sizes), documents, all_terms)
            vectors = Vectors(np.concatenate([[0], np.cumsum(sizes)]), terms, values)
            tree = ball_tree(vectors, np.flatnonzero(sizes), size)
            for query in asked:
                search(tree, ids, query, size, limit)
            waiting.clear()

        for batch in batches:
            sizes = batch.column("terms").value_lengths().to_numpy(zero_copy_only=False)
            lists = [batch.column(c).flatten().to_numpy() for c in ("terms", "times")]
            waiting.append((batch.column("doc_id").to_numpy(), batch.column("n").to_numpy(), sizes, *lists))
            if sum(len(x[3]) for x in waiting) > TREE_ENTRIES:
                search_waiting()
        if waiting:
            search_waiting()
        found = [(k, -doc, score) for k, query in enumerate(asked) for score, doc in query.best]
        item, doc, score = zip(*found) if found else ((), (), ())
        names = pa.array(item_ids, items_type)
        yield pa.RecordBatch.from_arrays([names.take(pa.array(item, pa.int64())), pa.array(doc, pa.int64()), pa.array(score, pa.int64())], ["item_id", "doc_id", "score"])

    items_type = texts["item_id"].type
    return counted.filter("size(terms) > 0 AND doc_id IS NOT NULL").mapInArrow(run, f"item_id {items.schema['item_id'].dataType.simpleString()}, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, limit: int = BEST) -> DataFrame:
    """For each of ``items`` (item_id, text), the ``limit`` documents (doc_id, text) that score highest.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased, compared by 64-bit hashes. Ranks start at 1; equal scores go
    by the lowest ``doc_id``. Only scores above 0 count, so items and documents
    without terms (null and empty texts among them) have no rows, nor have
    documents without an id. Each row of ``items`` is ranked by itself, with
    repeated rows counted once.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = items.select("item_id", F.col("text").cast("string").alias("text")).distinct()
    letters = items.agg(F.sum(F.length("text")).alias("n")).first()["n"] or 0
    blocks = 1 + letters // (BLOCK_TERMS * 4)
    found = None
    for k in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        block = _search_block(docs, part, limit)
        found = block if found is None else found.unionByName(block)
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= limit).select("item_id", "rank", "doc_id", "score")

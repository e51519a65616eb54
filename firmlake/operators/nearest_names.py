"""The companies whose names begin most like a mistyped one.

Neighbouring names form runs, and each run is compared with all terms from its
beginnings down, one character at a time, so that a beginning that names share
is compared once. What it already differs by rules out all names under it that
can't be nearer than companies already known. A sample of the names is compared
first, so that every run knows some.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmlake.functions.text import clean_text, is_off
from firmlake.operators.requests import action_kind, distinct_requests, resolve_requests
from firmlake.operators.search import DEFAULT_LIMIT
from firmlake.plans.registry import Registry
from firmlake.session import ensure_checkpoint_dir

#: Share of all names, and most of them, that are compared under one key.
MOST_OF_A_KEY, MOST_NAMES = 0.01, 1 << 17
#: Names that are compared first.
SAMPLE = 1 << 14
#: Most table cells that are computed at once.
CELLS = 1 << 20

_BOUNDS = T.StructType([T.StructField("low", T.IntegerType()), T.StructField("high", T.IntegerType())])


def _characters(texts: pd.Series, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Code points, one text a column, filled up with ``end``; and the lengths."""
    points = [np.frombuffer(t.encode("utf-32-le"), np.int32) for t in texts]
    sizes = np.array([len(p) for p in points])
    out = np.full((sizes.max(initial=0), len(points)), end, np.int32)
    for k, p in enumerate(points):
        out[: len(p), k] = p
    return out, sizes


def prefix_distances(terms: pd.Series, heads: pd.Series) -> pd.DataFrame:
    """Bounds of the edits that turn each term into a beginning of a name that starts with ``head``.

    ``high`` edits turn the term into some beginning of ``head`` itself, and no
    longer name under it needs fewer than ``low``.
    """
    term, term_size = _characters(terms, -1)
    head, head_size = _characters(heads, -2)
    every = np.arange(len(terms))
    row = np.repeat(np.arange(len(term) + 1, dtype=np.int32)[:, None], len(terms), axis=1)
    high = row[term_size, every]
    for j, character in enumerate(head):
        new = np.empty_like(row)
        new[0] = j + 1
        change = np.minimum(row[1:] + 1, row[:-1] + (term != character))
        for i in range(len(term)):
            np.minimum(change[i], new[i] + 1, out=new[i + 1])
        row = np.where(j < head_size, new, row)
        high = np.minimum(high, row[term_size, every])
    return pd.DataFrame({"low": np.minimum(row.min(axis=0), high), "high": high})


def _bounds(term: str, head: str) -> Column:
    def measure(terms: pd.Series, heads: pd.Series) -> pd.DataFrame:
        at_once = max(1, CELLS // (int(terms.str.len().max()) + 1)) if len(terms) else 1
        parts = [prefix_distances(terms[k : k + at_once], heads[k : k + at_once]) for k in range(0, len(terms), at_once)]
        return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({"low": [], "high": []})

    return F.pandas_udf(measure, _BOUNDS)(term, head)


@dataclass(frozen=True)
class _Level:
    """All beginnings of one length in sorted names: where their longer ones start, and which names they open."""

    children: np.ndarray  # by place in the level above, with one more at the end
    character: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    whole: np.ndarray  # the end of a name counts as a character, and nothing follows it


def _levels(names: list[str], alphabet: np.ndarray, most: int) -> list[_Level]:
    """Beginnings of up to ``most`` characters; each character is its place in ``alphabet``, or the alphabet's length."""
    starts = np.cumsum([0] + [len(name) + 1 for name in names])
    points = np.frombuffer("\0".join([*names, ""]).encode("utf-32-le"), np.int32).copy()
    points[starts[1:] - 1] = -1
    levels, inside, above, size = [], np.arange(len(names)), np.zeros(len(names), int), 1
    while len(inside) and len(levels) < most:
        here = points[starts[inside] + len(levels)]
        new = np.append(True, (here[1:] != here[:-1]) | (above[1:] != above[:-1]))
        first = np.flatnonzero(new)
        character, begin = here[first], inside[first]
        place = np.minimum(np.searchsorted(alphabet, character), len(alphabet) - 1)
        place = np.where(alphabet[place] == character, place, len(alphabet))
        children = np.searchsorted(above[first], np.arange(size + 1))
        levels.append(_Level(children, place, begin, begin + np.diff(first, append=len(inside)), character == -1))
        size, on = len(first), here != -1
        inside, above = inside[on], (np.cumsum(new) - 1)[on]
    return levels


def _spread(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of some ranges, each with the place of its range."""
    sizes = end - begin
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) + (begin - np.cumsum(sizes) + sizes)[owner]


def _nearest_under(levels: list[_Level], total: np.ndarray, terms: np.ndarray, sizes: np.ndarray, most: np.ndarray, limit: int) -> list[np.ndarray]:
    """Ranges of names as near to each term as ``most``, which falls as nearer ones are found.

    ``total`` has the companies before each name. Returns terms, begins, ends and distances.
    """
    longest = len(terms)
    rows = np.arange(longest + 1, dtype=np.min_scalar_type(-4 * (longest + 1)))[:, None]
    known = np.zeros((len(sizes), longest + 1))
    found = [np.zeros((4, 0), int)]
    every = np.arange(len(sizes))
    waiting = [(0, every, np.zeros(len(sizes), int), np.repeat(rows, len(sizes), axis=1), sizes)]
    while waiting:
        depth, term, place, row, high = waiting.pop()
        level = levels[depth]
        begin, end = level.children[place], level.children[place + 1]
        if len(term) > 1 and (end - begin).sum() * (longest + 1) > CELLS:
            half = len(term) // 2
            waiting += [(depth, term[part], place[part], row[:, part], high[part]) for part in (slice(half, None), slice(half))]
            continue
        owner, place = _spread(begin, end)
        term, row = term[owner], row[:, owner]
        new = np.empty_like(row)
        new[0] = depth + 1
        np.minimum(row[1:] + 1, row[:-1] + (terms[:, term] != level.character[place]), out=new[1:])
        new -= rows
        np.minimum.accumulate(new, axis=0, out=new)
        new += rows
        high = np.minimum(high[owner], new[sizes[term], np.arange(len(term))])
        low = new.min(axis=0)

        # Nothing longer is nearer than a settled beginning, so all its names are as near.
        settled = (low >= high) | level.whole[place] | (depth + 1 == len(levels))
        begin, end = level.begin[place], level.end[place]
        companies = total[end] - total[begin]
        if len(term):
            some = slice(term[0], term[-1] + 1)
            cell, shape = (term - term[0]) * (longest + 1) + high, known[some].shape
            sure = known[some] + np.bincount(cell, companies, known[some].size).reshape(shape)
            known[some] += np.bincount(cell[settled], companies[settled], known[some].size).reshape(shape)
            enough = np.cumsum(sure, axis=1) >= limit
            most[some] = np.where(enough.any(axis=1), np.minimum(most[some], enough.argmax(axis=1)), most[some])
        near = settled & (high <= most[term])
        found.append(np.array([term[near], begin[near], end[near], high[near]]))
        on = ~settled & (low < most[term])
        if on.any():
            waiting.append((depth + 1, term[on], place[on], new[:, on], high[on]))
    found = np.concatenate(found, axis=1)
    return list(found[:, found[3] <= most[found[0]]])


def nearest_of_run(names: pd.DataFrame, asked: pd.DataFrame, limit: int) -> pd.DataFrame:
    """The names that each term's ``limit`` nearest companies can have.

    ``names`` has each ``legal_name`` once, with ``n`` companies counted at it.
    ``asked`` has each ``term`` and ``most``, a distance within which enough
    companies are known, or NULL. All nearer names are returned, and of those
    exactly as far as the last as many as can fill the list.
    """
    if names.empty or asked.empty:
        return pd.DataFrame(columns=["term", "head", "n", "distance"]).astype({"n": int, "distance": int})
    names = names.sort_values("legal_name", ignore_index=True)
    asked = asked.assign(size=asked["term"].str.len()).sort_values("size", ignore_index=True)
    total = np.append(0, np.cumsum(names["n"].to_numpy()))
    counted = np.flatnonzero(names["n"])
    alphabet = np.unique(np.frombuffer(("".join(asked["term"]) + "\0").encode("utf-32-le"), np.int32))
    # A beginning of twice a term's length is no nearer than an empty one.
    levels = _levels(names["legal_name"].tolist(), alphabet, 2 * int(asked["size"].max()) + 1)
    parts, start = [], 0
    while start < len(asked):
        at_once = max(1, int(np.searchsorted((asked["size"][start:] + 1) * np.arange(1, len(asked) - start + 1), CELLS, "right")))
        some = asked[start : start + at_once]
        points, sizes = _characters(some["term"], -1)
        points = np.where(points < 0, -1, np.searchsorted(alphabet, points))
        most = pd.to_numeric(some["most"]).fillna(sizes.max() + 1).to_numpy().astype(int)
        term, begin, end, distance = _nearest_under(levels, total, points, sizes, most, limit)
        nearer = distance < most[term]
        owner, name = _spread(begin[nearer], end[nearer])
        equal = np.searchsorted(counted, begin[~nearer]), np.searchsorted(counted, end[~nearer])
        last, filling = _spread(equal[0], np.minimum(equal[1], equal[0] + limit))
        for of, to, cut in ((np.flatnonzero(nearer)[owner], name, False), (np.flatnonzero(~nearer)[last], counted[filling], True)):
            part = pd.DataFrame({"term": some["term"].to_numpy()[term[of]], "head": names["legal_name"].to_numpy()[to], "n": names["n"].to_numpy()[to], "distance": distance[of]})
            parts.append(part[part.groupby("term").cumcount() < limit] if cut else part)
        start += at_once
    return pd.concat(parts, ignore_index=True).astype({"term": object, "head": object})


_NEAR = "term string, head string, n long, distance int"


def _near_names(names: DataFrame, asked: DataFrame, runs: int, limit: int) -> DataFrame:
    """What ``nearest_of_run`` returns for the names and terms of each ``run``."""

    def search(names: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        return nearest_of_run(names, asked, limit)

    # Comparing takes long for the few bytes that are read, so the number of tasks is fixed.
    names, asked = (df.repartition(runs, "run").groupBy("run") for df in (names, asked))
    return names.cogroup(asked).applyInPandas(search, _NEAR)


def _near_sample(sample: pd.DataFrame, asked: DataFrame, runs: int, limit: int) -> DataFrame:
    """The same for a few names that every task has, and the terms dealt out by ``run``."""

    def search(asked: pd.DataFrame) -> pd.DataFrame:
        return nearest_of_run(sample, asked, limit)

    return asked.repartition(runs, "run").groupBy("run").applyInPandas(search, _NEAR)


def _enough(near: DataFrame, limit: int) -> DataFrame:
    """For each term the distance ``most`` within which ``limit`` companies are known, or NULL."""
    so_far = F.sum("n").over(Window.partitionBy("term").orderBy("distance"))
    known = near.groupBy("term", "distance").agg(F.sum("n").alias("n")).withColumn("known", so_far)
    return known.groupBy("term").agg(F.min(F.when(F.col("known") >= limit, F.col("distance"))).alias("most"))


def _still_near(near: DataFrame, limit: int) -> DataFrame:
    """The (term, head) pairs nearer than the last of ``limit`` companies, and as many equally near as can fill the list.

    ``near`` may hold a pair twice. All steps follow one order within each term, so its rows are shuffled and sorted once.
    """
    in_order = Window.partitionBy("term").orderBy("distance", F.desc("counts"), "head")
    by_distance = Window.partitionBy("term").orderBy("distance")
    once = near.withColumn("counts", F.col("n") > 0).withColumn("last", F.lag("head").over(in_order)).filter("last is null or last != head")
    placed = once.withColumn("place", F.row_number().over(in_order))
    known = placed.withColumns({"known": F.sum("n").over(by_distance), "first": F.rank().over(by_distance)})
    most = F.min(F.when(F.col("known") >= limit, F.col("distance"))).over(Window.partitionBy("term"))
    fills = f"distance = most and counts and place - first < {limit}"
    return known.withColumn("most", most).filter(f"most is null or distance < most or {fills}").select("term", "head")


def nearest_companies(companies: DataFrame, terms: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """For each distinct ``term``, the ``limit`` companies with the nearest names, or all if fewer.

    ``companies`` has ``company_id`` and ``legal_name``. The distance is the
    fewest insertions, deletions and replacements of a character that turn the
    term into some beginning of a name. A company counts by its nearest name,
    of equally near ones the smallest. NULL names never count. Returns
    (term, company_id, legal_name, distance).
    """
    ensure_checkpoint_dir(companies.sparkSession)
    named = companies.filter("legal_name is not null").select("company_id", "legal_name").distinct().checkpoint()
    # Each company is counted at one of its names, so that no list of names is taken for more companies than it has.
    counted = named.groupBy("company_id").agg(F.min("legal_name").alias("legal_name")).groupBy("legal_name").agg(F.count(F.lit(1)).alias("n"))
    names = named.select("legal_name").distinct().join(counted, "legal_name", "left").select("legal_name", F.coalesce("n", F.lit(0)).alias("n")).checkpoint()

    asked = terms.select("term").distinct().checkpoint()
    runs = ceil(max(1 / MOST_OF_A_KEY, names.count() / MOST_NAMES))
    every_run = F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run")
    sample = names.filter("n > 0").orderBy(F.xxhash64("legal_name"), "legal_name").limit(SAMPLE).checkpoint().toPandas()
    dealt = asked.select("term", F.lit(None).cast("int").alias("most"), F.pmod(F.hash("term"), F.lit(runs)).alias("run"))
    first = _near_sample(sample, dealt, runs, limit).checkpoint()
    in_order = names.repartitionByRange(runs, "legal_name").withColumn("run", F.spark_partition_id()).checkpoint()
    others = _near_names(in_order, asked.join(_enough(first, limit), "term", "left").select("*", every_run), runs, limit)
    near = _still_near(first.unionByName(others), limit)

    # As many companies of one name as fill a list are enough, however many bear it.
    bearer = F.row_number().over(Window.partitionBy("legal_name").orderBy("company_id"))
    bearers = named.withColumn("bearer", bearer).filter(F.col("bearer") <= limit)
    found = near.join(bearers, near["head"] == bearers["legal_name"]).select("term", "company_id").distinct()
    every_name = found.join(named, "company_id").select("term", "company_id", "legal_name", _bounds("term", "legal_name").alias("bounds"))
    best = every_name.groupBy("term", "company_id").agg(F.min(F.struct("bounds.high", "legal_name")).alias("best"))
    rank = F.row_number().over(Window.partitionBy("term").orderBy("best", "company_id"))
    nearest = best.withColumn("rank", rank).filter(F.col("rank") <= limit)
    return nearest.select("term", "company_id", "best.legal_name", F.col("best.high").alias("distance"))


def nearest_company_names(reg: Registry, requests: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The companies with the closest names for every search by name alone that found nothing."""
    ensure_checkpoint_dir(requests.sparkSession)
    by_name = (action_kind(F.col("action")) == "search") & is_off(F.col("tax_id")) & ~is_off(clean_text(F.col("name")))
    searches = distinct_requests(requests.filter(by_name))
    # With nothing but a name to look for, as the constants tell Spark, no company is looked up by its id. One match is enough to know.
    names_only = searches.withColumns({"action": F.lit("search"), "tax_id": F.lit(None).cast("string")})
    missed = resolve_requests(reg, names_only, limit=1).filter("outcome = 'not_found'").select("request_id")
    terms = searches.select("request_id", clean_text(F.col("name")).alias("term")).join(missed, "request_id").checkpoint()
    return terms.join(nearest_companies(reg.companies, terms, limit), "term").select("request_id", "company_id", "legal_name", "distance")

"""Quality rules: fixed limits, then robust multivariate outliers.

Each text becomes a short vector of transformed statistics. For every language
and source, the minimum-covariance-determinant estimate finds the centre and
spread of the most concentrated three quarters of the vectors, so that junk
can't widen what counts as normal; documents far from it by Mahalanobis
distance are rejected. The fewer documents a group has, the more its estimate
leans on that of its language. Everything is a DataFrame expression: concentration
steps are aggregates over all documents, and a covariance is solved column by
column on one row per group.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
WINDOW_WORDS = 5
FEWEST_WORDS, MOST_REPEATED_PERCENT = 10, 20

#: Share of a group's vectors that the estimate rests on, and what makes the
#: covariance of that share of normal vectors whole again (five dimensions).
CORE, CORE_FACTOR = 0.75, 1.496
#: Squared distance from which a document is rejected; one normal vector in 70,000 is beyond.
FARTHEST = 30.0
#: Least spread of each statistic, so that a group without any symbols doesn't
#: reject its first one. Repetition comes by whole lines, so it gets more room.
LEAST_SPREAD = (0.05, 0.05, 0.05, 0.1, 0.1)
#: With this many documents, a group's own estimate and its language's count alike.
EVEN_GROUP = 100
STEPS = 4

_DIMS = range(5)
#: What estimates are made for, widest first: all documents, languages, and their sources.
_LEVELS = ([], ["lang"], ["lang", "source"])
_MEANS = [f"m{i}" for i in _DIMS]
_PRODUCTS = [(i, j) for i in _DIMS for j in range(i + 1)]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda total, x: total + x)


def repeated_words(hashes: Column) -> Column:
    """How many words lie in a 5-word window that the text holds twice or more.

    Windows are sorted by content, so equal ones are neighbours; the places of
    those, sorted again, each add the words up to the next, five at most.
    """

    def windows(words: Column) -> Column:
        parts = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW_WORDS)])
        return F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), parts)

    def covered(places: Column) -> Column:
        step = lambda p, k: F.least(F.coalesce(F.get(places, k + 1) - p, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)).cast("long")
        return _total(F.transform(places, step))

    def repeated(pairs: Column) -> Column:
        same = lambda x, k: x["w"].eqNullSafe(F.get(pairs, k - 1)["w"]) | x["w"].eqNullSafe(F.get(pairs, k + 1)["w"])
        return F.array_sort(F.transform(F.filter(pairs, same), lambda x: x["i"]))

    def count(found: Column) -> Column:
        pairs = F.array_sort(F.transform(found, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        several = F.size(F.array_distinct(found)) < F.size(found)
        return F.when(several, _let(_let(pairs, repeated), covered)).otherwise(F.lit(0).cast("long"))

    return _let(hashes, lambda h: F.when(F.size(h) >= WINDOW_WORDS, _let(windows(h), count)).otherwise(F.lit(0).cast("long")))


def with_statistics(docs: DataFrame, whole_rows: bool = False) -> DataFrame:
    """(doc_id, lang, source) and the counts that the rules use, from whole texts.

    Null texts count as empty. ``n_dup_lines`` are lines with a word that
    equal an earlier line. With ``whole_rows`` each row also carries the
    document as it came, in the struct ``document``.
    """
    carried = ["document"] if whole_rows else []
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return (
        docs.select("doc_id", "lang", "source", text.alias("text"), *([F.struct("*").alias("document")] if whole_rows else []))
        .select("*", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"))
        .select(
            *carried,
            "doc_id",
            "lang",
            "source",
            F.size("words").cast("long").alias("n_words"),
            _total(F.transform("words", lambda w: F.length(w).cast("long"))).alias("word_chars"),
            F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
            _let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct"))).alias("lines"),
            repeated_words(F.transform("words", lambda w: F.xxhash64(w))).alias("n_repeat_words"),
        )
        .withColumn("n_lines", F.col("lines.all").cast("long"))
        .withColumn("n_dup_lines", (F.col("lines.all") - F.col("lines.distinct")).cast("long"))
        .drop("lines")
    )


def _vector() -> list[Column]:
    """The statistics as numbers of like spread; a few pseudo-counts calm short texts."""
    share = lambda part, whole, calm: F.sqrt(F.col(part) / (F.col(whole) + float(calm)))
    return [
        F.log((F.col("word_chars") + 250.0) / (F.col("n_words") + 50.0)),
        share("n_symbols", "word_chars", 50),
        share("n_capitals", "word_chars", 50),
        share("n_repeat_words", "n_words", 50),
        share("n_dup_lines", "n_lines", 10),
    ]


def _solved(moments: DataFrame) -> DataFrame:
    """Adds the LDL' factors (``l``, ``d``) of each covariance and their ``volume``."""
    out = moments
    for j in _DIMS:
        inner = lambda i: F.col(f"c{i}{j}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") * F.col(f"d{k}") for k in range(j)), F.lit(0.0))
        pivot = F.greatest(inner(j), F.lit(0.0)) + LEAST_SPREAD[j] ** 2
        out = out.withColumn(f"d{j}", pivot).withColumns({f"l{i}{j}": inner(i) / F.col(f"d{j}") for i in _DIMS if i > j})
    return out.withColumn("volume", reduce(lambda a, b: a * b, [F.col(f"d{j}") for j in _DIMS]))


def _moments(rows: DataFrame, keys: list[str], factor: float = 1.0) -> DataFrame:
    """Mean and covariance of the vectors of each group, the latter times ``factor``."""
    means = [F.avg(f"x{i}").alias(f"m{i}") for i in _DIMS]
    products = [(F.covar_pop(f"x{i}", f"x{j}") * factor).alias(f"c{i}{j}") for i, j in _PRODUCTS]
    return rows.groupBy(*keys).agg(*means, *products)


def _with_distance(rows: DataFrame, estimates: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Each row's squared Mahalanobis distance from its group's estimate, by forward substitution."""
    out = rows.join(estimates, keys, how)
    for i in _DIMS:
        out = out.withColumn(f"y{i}", F.col(f"x{i}") - F.col(f"m{i}") - sum((F.col(f"l{i}{k}") * F.col(f"y{k}") for k in range(i)), F.lit(0.0)))
    distance = sum((F.col(f"y{i}") ** 2 / F.col(f"d{i}") for i in _DIMS), F.lit(0.0))
    return out.withColumn("distance", distance)


def core_estimates(vectors: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimate of each ``cell`` of (cell, x0 ... x4).

    Two starts, the medians with the middle half's width and the plain
    mean and covariance, are each concentrated: the nearest three quarters of
    the cell's vectors give the next estimate, which never has a larger
    determinant. The one with the smaller determinant at the end is returned,
    as means ``m`` and covariances ``c``.
    """
    quartiles = vectors.groupBy("cell").agg(*[F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in _DIMS])
    width = lambda i: ((F.get(f"q{i}", F.lit(2)) - F.get(f"q{i}", F.lit(0))) / 1.349) ** 2
    middle = quartiles.select(
        "cell",
        *[F.get(f"q{i}", F.lit(1)).alias(f"m{i}") for i in _DIMS],
        *[(width(i) if i == j else F.lit(0.0)).alias(f"c{i}{j}") for i, j in _PRODUCTS],
    )
    starts = middle.withColumn("start", F.lit(0)).unionByName(_moments(vectors, ["cell"]).withColumn("start", F.lit(1)))
    estimates = stored(_solved(starts), "quality-estimates")
    keys = ["cell", "start"]
    for _ in range(STEPS):
        far = _with_distance(vectors, estimates, ["cell"])
        edge = far.groupBy(*keys).agg(F.percentile_approx("distance", CORE, 1000).alias("edge"))
        core = far.join(edge, keys).filter("distance <= edge")
        estimates = stored(_solved(_moments(core, keys, CORE_FACTOR)), "quality-estimates")
    best = estimates.groupBy("cell").agg(F.min(F.struct("volume", "start")).alias("best"))
    columns = [*_MEANS, *[f"c{i}{j}" for i, j in _PRODUCTS]]
    return estimates.join(best, "cell").filter("start = best.start").select("cell", *columns)


def _leaning(own: DataFrame, wider: DataFrame, move_centre: bool) -> DataFrame:
    """Estimates that lean on the wider ones named in ``within``, the more the fewer ``members`` they have.

    If the centre moves, the covariance is that of the mixture of both, so the
    distance between their centres counts as spread.
    """
    to = wider.select(F.col("cell").alias("within"), *[F.col(c).alias(f"w_{c}") for c in wider.columns if c[0] in "mc" and c[1:].isdigit()])
    w = F.lit(float(EVEN_GROUP)) / (F.col("members") + EVEN_GROUP)
    apart = lambda i: F.col(f"m{i}") - F.col(f"w_m{i}")
    spread = lambda i, j: w * (1 - w) * apart(i) * apart(j) if move_centre else F.lit(0.0)
    return own.join(to, "within").select(
        "cell",
        *[(F.col(f"m{i}") - (w * apart(i) if move_centre else F.lit(0.0))).alias(f"m{i}") for i in _DIMS],
        *[((1 - w) * F.col(f"c{i}{j}") + w * F.col(f"w_c{i}{j}") + spread(i, j)).alias(f"c{i}{j}") for i, j in _PRODUCTS],
    )


def group_estimates(vectors: DataFrame) -> DataFrame:
    """Centre and spread of each language and source of (lang, source, x0 ... x4), by ``cell``.

    A language keeps its own centre, but its spread leans on that of all
    documents; a source's centre and spread lean on its language's. One rule
    holds for groups of every size.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(k).alias("level"), _cell(k).alias("cell"), _cell(max(k - 1, 0)).alias("within")) for k in range(3)])).alias("at")
    placed = vectors.select(cells, *[f"x{i}" for i in _DIMS]).select("at.*", *[f"x{i}" for i in _DIMS])
    members = placed.groupBy("level", "cell", "within").agg(F.count(F.lit(1)).alias("members"))
    found = stored(core_estimates(placed).join(members, "cell"), "quality-estimates")
    of_level = lambda k: found.filter(F.col("level") == k)
    languages = _leaning(of_level(1), of_level(0), move_centre=False)
    return _leaning(of_level(2), languages, move_centre=True)


def _cell(level: int) -> Column:
    """Name of a row's group at a level; null values have names of their own."""
    return F.to_json(F.struct(F.lit(level).alias("level"), *_LEVELS[level]))


def judged_documents(docs: DataFrame, whole_rows: bool = False) -> DataFrame:
    """Every document's counts and verdict.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``. A document
    fails outright (``base_failed``) with under 10 words, or with over 20% of
    its words in repeated 5-word windows. Of the others, one too far from the
    core of its language and source is not ``kept``. Returns one row per input
    row; null texts count as empty, null languages and sources as values of
    their own. ``distance`` is null where all of a group fails outright. With
    ``whole_rows`` the struct ``document`` holds the row as it came.
    """
    few = F.col("n_words") < FEWEST_WORDS
    repeats = 100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    counted = with_statistics(docs, whole_rows).withColumn("base_failed", few | repeats)
    counted = stored(counted.withColumns({f"x{i}": x for i, x in enumerate(_vector())}), "quality-statistics")

    vectors = counted.filter("not base_failed").select("lang", "source", *[f"x{i}" for i in _DIMS])
    estimates = stored(_solved(group_estimates(vectors)), "quality-estimates")
    far = _with_distance(counted.withColumn("cell", _cell(2)), estimates, ["cell"], "left")
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", *(["document"] if whole_rows else [])]
    return far.select(*columns, "distance", (~F.col("base_failed") & F.coalesce(F.col("distance") < FARTHEST, F.lit(False))).alias("kept"))


def kept_documents(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, columns as they came.

    Whole rows are stored beside their statistics, so verdicts need no join
    that would move every text.
    """
    return judged_documents(docs, whole_rows=True).filter("kept").select("document.*")

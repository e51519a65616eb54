"""Suggest a main activity code from an establishment's trade name.

A multinomial naive Bayes model is learned from establishments whose code is
in the activity lookup: per code, how many establishments carry it and how
often each trade-name word appears among them (Laplace smoothing). An
establishment whose code is missing or unknown gets the code with the
highest posterior over all codes.

The argmax is exact without scoring every (name, code) pair: a code that
shares no word with a name scores ``base(code, n)``, which depends on the
name only through its number ``n`` of known words, so one small table gives
the best such code for each ``n``; codes sharing a word are scored from the
(word, code) counts they share. Everything is aggregates and equi-joins, the
model is a table of (word, code, count) rows rather than a driver-side
object, and each distinct trade name is scored once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlake.functions.text import clean_text
from firmlake.operators.lookups import first_descriptions, known_codes
from firmlake.plans.registry import Registry
from firmlake.schema import BRANCH_KEY
from firmlake.session import ensure_checkpoint_dir

SMOOTHING = 1.0
# Stands for the number of known words when suggestions are tested, so that no tested name counts in it.
TEST_VOCABULARY = 10_000
#: Names that are scored together when suggestions are tested.
NAMES_AT_ONCE = 20_000


def words(trade_name) -> F.Column:
    """Distinct words of a cleaned trade name: runs of letters or digits."""
    parts = F.split(F.coalesce(trade_name, F.lit("")), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.filter(parts, lambda w: w != ""))


@dataclass(frozen=True)
class ActivityModel:
    codes: DataFrame  # activity_code, docs, words_total
    word_counts: DataFrame  # word, activity_code, n
    vocabulary: int


def train(labelled: DataFrame) -> ActivityModel:
    """Learn from rows of (trade_name, activity_code), one per establishment."""
    docs = labelled.select("activity_code", words(F.col("trade_name")).alias("words"))
    word_counts = (
        docs.select("activity_code", F.explode("words").alias("word"))
        .groupBy("word", "activity_code")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_code = docs.groupBy("activity_code").agg(
        F.count(F.lit(1)).alias("docs"), F.sum(F.size("words")).cast("long").alias("words_total")
    )
    vocabulary = word_counts.select("word").distinct().count()
    return ActivityModel(per_code, word_counts, vocabulary)


def predict(model: ActivityModel, names: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """Most probable code for each distinct ``trade_name`` in ``names``.

    Returns trade_name, suggested_code, shared_words (the name's words seen
    with that code in training) and log_score (the unnormalised log posterior).
    """
    log_alpha = math.log(smoothing)
    denominator = F.log(F.col("words_total") + F.lit(smoothing * max(model.vocabulary, 1)))
    distinct_names = names.select("trade_name").distinct()
    name_words = distinct_names.select("trade_name", F.explode(words(F.col("trade_name"))).alias("word"))
    known_words = name_words.join(model.word_counts.select("word").distinct(), on="word", how="left_semi")
    n_words = known_words.groupBy("trade_name").agg(F.count(F.lit(1)).alias("n_words"))
    sized = distinct_names.join(n_words, on="trade_name", how="left").select(
        "trade_name", F.coalesce("n_words", F.lit(0)).alias("n_words")
    )

    # Codes sharing at least one word with the name.
    shared = (
        known_words.join(model.word_counts, on="word")
        .groupBy("trade_name", "activity_code")
        .agg(
            F.count(F.lit(1)).alias("shared_words"),
            F.sum(F.log(F.col("n") + F.lit(smoothing)) - F.lit(log_alpha)).alias("bonus"),
        )
        .join(model.codes, on="activity_code")
        .join(sized, on="trade_name")
        .select(
            "trade_name",
            F.struct(
                (F.log("docs") + F.col("n_words") * (F.lit(log_alpha) - denominator) + F.col("bonus")).alias("log_score"),
                F.col("shared_words"),
                F.col("activity_code"),
            ).alias("pick"),
        )
    )

    # Best code sharing no word, for every word count that occurs.
    counts = sized.select("n_words").distinct()
    most = counts.agg(F.max("n_words").alias("m")).first()["m"] or 0
    best_base = (
        model.codes.select("activity_code", "docs", "words_total", F.explode(F.sequence(F.lit(0), F.lit(most))).alias("n_words"))
        .join(counts, on="n_words", how="left_semi")
        .groupBy("n_words")
        .agg(
            F.max(
                F.struct(
                    (F.log("docs") + F.col("n_words") * (F.lit(log_alpha) - denominator)).alias("log_score"),
                    F.lit(0).cast("long").alias("shared_words"),
                    F.col("activity_code"),
                )
            ).alias("pick")
        )
    )
    unshared = sized.join(best_base, on="n_words").select("trade_name", "pick")

    best = shared.unionByName(unshared).groupBy("trade_name").agg(F.max("pick").alias("b"))
    return best.select(
        "trade_name",
        F.col("b.activity_code").alias("suggested_code"),
        F.col("b.shared_words").alias("shared_words"),
        F.col("b.log_score").alias("log_score"),
    )


def activity_code_from_trade_name(reg: Registry, smoothing: float = SMOOTHING) -> DataFrame:
    """Suggested code for every establishment whose main activity code is missing or unknown."""
    rows = reg.branches.select(*BRANCH_KEY, "trade_name", "activity_code").distinct()
    known = known_codes(reg.activities, "activity_code")
    labelled = rows.join(known, on="activity_code", how="left_semi").filter(
        F.col("trade_name").isNotNull() & (F.col("trade_name") != "")
    )
    unknown = rows.join(known, on="activity_code", how="left_anti")
    model = train(labelled)
    suggestions = predict(model, unknown, smoothing)
    names = first_descriptions(reg.activities, "suggested_code", "suggested_activity")
    return (
        unknown.join(suggestions, on=unknown["trade_name"].eqNullSafe(suggestions["trade_name"]), how="left")
        .drop(suggestions["trade_name"])
        .join(names, on="suggested_code", how="left")
        .select(*BRANCH_KEY, "trade_name", "activity_code", "suggested_code", "suggested_activity", "shared_words")
    )


def _without_own(totals: DataFrame, own: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Totals less those of each row's own company, where something is left."""
    own = own.select(*keys, *[F.col(c).alias(f"own_{c}") for c in columns])
    left = [(F.col(c) - F.coalesce(f"own_{c}", F.lit(0))).alias(c) for c in columns]
    rest = [c for c in totals.columns if c not in columns]
    return totals.join(own, on=keys, how="left").select(*rest, *left).filter(F.col(columns[0]) > 0)


def _base(smoothing: float) -> F.Column:
    """Score of a code for a name of ``n_words`` known words, none of which it shares."""
    return F.log("docs") + F.col("n_words") * _per_word(smoothing)


def _per_word(smoothing: float) -> F.Column:
    return math.log(smoothing) - F.log(F.col("words_total") + smoothing * TEST_VOCABULARY)


def _bonus(smoothing: float) -> F.Column:
    """What a word adds to the score of a code that it was seen ``n`` times with."""
    return F.log(F.col("n") + smoothing) - math.log(smoothing)


def _best_codes(asked: pd.DataFrame, learned: pd.DataFrame) -> pd.DataFrame:
    """The best code for each row of ``asked`` that its company doesn't have itself.

    ``learned`` has each word's codes, by number, and what it adds to their
    scores. The row without a word has all codes, in order of their number.
    """
    every = learned["word"].isna()
    result = ["company_id", "trade_name", "log_score", "shared_words", "number"]
    if asked.empty:
        return pd.DataFrame(columns=result)
    prior, per_word = (np.asarray(learned.loc[every, c].iloc[0]) for c in ("values", "per_word"))
    seen = {word: (np.asarray(codes), np.asarray(values), set(codes)) for word, codes, values in learned.loc[~every, ["word", "codes", "values"]].itertuples(index=False)}
    rows = []
    for company, name, known, had in asked[["company_id", "trade_name", "known", "had"]].itertuples(index=False):
        bonus = np.zeros(len(prior))
        for word in known:
            codes, values, _ = seen[word]
            bonus[codes] += values
        score = prior + len(known) * per_word + bonus
        score[had] = -np.inf
        best = np.flatnonzero(score == score.max())
        if score[best[0]] > -np.inf:
            shared = [sum(code in seen[word][2] for word in known) for code in best]
            most, code = max(zip(shared, best))
            rows.append((company, name, score[code], most, code))
    return pd.DataFrame(rows, columns=result)


def _foreign_codes(model: ActivityModel, known: DataFrame, own_codes: DataFrame, smoothing: float) -> DataFrame:
    """The best code that its company doesn't have, for each (company_id, trade_name) with its ``known`` words.

    Names are scored in blocks, each of which gets every word's codes once. So
    the pairs of names and codes are never rows.
    """
    ensure_checkpoint_dir(known.sparkSession)
    number = (F.row_number().over(Window.orderBy("activity_code")) - 1).alias("number")  # one row per code
    codes = model.codes.select("*", number).checkpoint()
    had = own_codes.join(codes.select("activity_code", "number"), "activity_code").groupBy("company_id").agg(F.collect_list("number").alias("had"))
    blocks = max(1, math.ceil(known.count() / NAMES_AT_ONCE))
    block = F.pmod(F.xxhash64("company_id", "trade_name"), F.lit(blocks)).cast("int").alias("block")
    asked = known.join(had, "company_id").select(block, "company_id", "trade_name", "known", "had")

    in_order = lambda *columns: F.array_sort(F.collect_list(F.struct("number", *columns)))
    of_word = model.word_counts.join(codes.select("activity_code", "number"), "activity_code").withColumn("bonus", _bonus(smoothing))
    of_word = of_word.groupBy("word").agg(in_order("bonus").alias("all"))
    of_word = of_word.select("word", F.col("all.number").alias("codes"), F.col("all.bonus").alias("values"), F.lit(None).cast("array<double>").alias("per_word"))
    prior = codes.select("number", F.log("docs").alias("prior"), _per_word(smoothing).alias("per_word")).agg(in_order("prior", "per_word").alias("all"))
    prior = prior.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(None).cast("string").alias("word"), F.col("all.number").alias("codes"), F.col("all.prior").alias("values"), F.col("all.per_word").alias("per_word"))
    needed = known.select(block, F.explode("known").alias("word")).distinct()
    learned = needed.join(of_word, "word").select(*prior.columns).unionByName(prior)

    scored = asked.groupBy("block").cogroup(learned.groupBy("block")).applyInPandas(_best_codes, "company_id string, trade_name string, log_score double, shared_words long, number int")
    return scored.join(codes.select("number", "activity_code"), "number")


def suggestions_from_others(labelled: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """The code that all other companies' filings suggest for each (company_id, trade_name).

    ``labelled`` has company_id, trade_name and activity_code. The model is
    learned once; each company's own counts are taken off where they matter: in
    the codes and words that it has itself. Without filings of other companies
    nothing is suggested.
    """
    model = train(labelled)
    own = labelled.select("company_id", "activity_code", words(F.col("trade_name")).alias("words"))
    own_codes = own.groupBy("company_id", "activity_code").agg(F.count(F.lit(1)).alias("docs"), F.sum(F.size("words")).cast("long").alias("words_total"))
    own_words = own.select("company_id", "activity_code", F.explode("words").alias("word")).groupBy("company_id", "word", "activity_code").agg(F.count(F.lit(1)).alias("n"))
    pick = lambda score, n: F.struct(score.alias("log_score"), n.cast("long").alias("shared_words"), F.col("activity_code")).alias("pick")

    # A word is known if a name of another company has it.
    name = ["company_id", "trade_name"]
    asked = labelled.select(*name).distinct()
    asked_words = asked.select(*name, F.explode(words(F.col("trade_name"))).alias("word"))
    of_word, own_of_word = model.word_counts.groupBy("word").agg(F.sum("n").alias("n")), own_words.groupBy("company_id", "word").agg(F.sum("n").alias("n"))
    known_words = _without_own(asked_words.join(of_word, "word"), own_of_word, ["company_id", "word"], ["n"]).select(*name, "word")
    known = asked.join(known_words.groupBy(*name).agg(F.array_sort(F.collect_list("word")).alias("known")), name, "left")
    known = known.withColumn("known", F.coalesce("known", F.array().cast("array<string>")))
    ensure_checkpoint_dir(labelled.sparkSession)
    known = known.checkpoint()

    # The company's own codes, as the filings of others have them.
    left = _without_own(own_codes.select("company_id", "activity_code").join(model.codes, "activity_code"), own_codes, ["company_id", "activity_code"], ["docs", "words_total"])
    seen = known.select(*name, F.explode("known").alias("word")).join(left.select("company_id", "activity_code"), "company_id").join(model.word_counts, ["word", "activity_code"])
    seen = _without_own(seen, own_words, ["company_id", "word", "activity_code"], ["n"])
    seen = seen.groupBy(*name, "activity_code").agg(F.count(F.lit(1)).alias("shared_words"), F.sum(_bonus(smoothing)).alias("bonus"))
    of_company = known.select(*name, F.size("known").alias("n_words")).join(left, "company_id").join(seen, [*name, "activity_code"], "left").fillna(0, ["shared_words", "bonus"])
    of_company = of_company.select(*name, pick(_base(smoothing) + F.col("bonus"), F.col("shared_words")))

    others = _foreign_codes(model, known, own_codes, smoothing).select(*name, pick(F.col("log_score"), F.col("shared_words")))
    best = of_company.unionByName(others).groupBy(*name).agg(F.max("pick").alias("best"))
    return best.select(*name, F.col("best.activity_code").alias("suggested_code"))


def suggestion_accuracy(filings: DataFrame, activities: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """How often each activity code is suggested, and rightly, for filings not learned from.

    Every filing with a name and a known code is tested; neither it nor other
    filings of its company play a role in its suggestion.
    """
    named = filings.select(
        "company_id",
        clean_text(F.col("trade_name")).alias("trade_name"),
        clean_text(F.col("activity_code"), upper=False).alias("activity_code"),
    ).filter("trade_name != ''")
    ensure_checkpoint_dir(filings.sparkSession)
    labelled = named.join(known_codes(activities, "activity_code"), on="activity_code", how="left_semi").checkpoint()  # read many times
    counted = labelled.groupBy("company_id", "trade_name", "activity_code").agg(F.count(F.lit(1)).alias("filings"))
    tested = counted.join(suggestions_from_others(labelled, smoothing), on=["company_id", "trade_name"])
    right = F.col("activity_code") == F.col("suggested_code")
    sides = F.array(
        F.struct(F.col("activity_code"), F.col("filings").alias("labelled"), F.lit(0).cast("long").alias("suggested"), F.when(right, F.col("filings")).otherwise(0).alias("correct")),
        F.struct(F.col("suggested_code").alias("activity_code"), F.lit(0).cast("long").alias("labelled"), F.col("filings").alias("suggested"), F.lit(0).cast("long").alias("correct")),
    )
    totals = [F.sum(c).alias(c) for c in ("labelled", "suggested", "correct")]
    return tested.select(F.inline(sides)).groupBy("activity_code").agg(*totals)

"""Nearest company names against comparing a term with every name."""

import random
from dataclasses import replace
from datetime import datetime

import pandas as pd

from firmlake.operators.nearest_names import _still_near, nearest_companies, nearest_company_names, nearest_of_run, prefix_distances


def _distance(term, name):
    """Fewest edits that turn the term into some beginning of the name."""
    row = list(range(len(term) + 1))
    best = row[-1]
    for j, c in enumerate(name, 1):
        new = [j]
        for i, t in enumerate(term, 1):
            new.append(min(row[i] + 1, new[-1] + 1, row[i - 1] + (t != c)))
        row = new
        best = min(best, row[-1])
    return best


def _word(rng, most):
    return "".join(rng.choice("ABÇ %") for _ in range(rng.randint(0, most)))


def test_bounds_hold_for_every_longer_name():
    rng = random.Random(3)
    terms, heads = zip(*[(_word(rng, 7), _word(rng, 6)) for _ in range(400)])
    bounds = prefix_distances(pd.Series(terms), pd.Series(heads))
    for term, head, low, high in zip(terms, heads, bounds["low"], bounds["high"]):
        assert high == _distance(term, head)
        assert low <= _distance(term, head + _word(rng, 9)) <= high


def test_lists_equal_comparing_all_names(spark):
    rng = random.Random(4)
    rows = [(f"{rng.randrange(150):03}", _word(rng, 20)) for _ in range(260)] + [("900", None), ("000", "ABÇ"), ("000", "ABÇ")]
    rows += [(f"X{k}", "BARBARA") for k in range(30)]
    terms = sorted({_word(rng, 12) for _ in range(25)} - {""}) + ["B", "BARBRA"]
    found = nearest_companies(spark.createDataFrame(rows, "company_id string, legal_name string"), spark.createDataFrame([(t,) for t in terms * 2], "term string"), 7)
    lists = {t: {} for t in terms}
    for r in found.collect():
        assert r.company_id not in lists[r.term]
        lists[r.term][r.company_id] = (r.distance, r.legal_name)
    for term in terms:
        nearest = {}
        for company_id, name in rows:
            if name is not None:
                here = (_distance(term, name), name)
                nearest[company_id] = min(nearest.get(company_id, here), here)
        assert all(nearest[c] == got for c, got in lists[term].items())
        assert sorted(d for d, _ in lists[term].values()) == sorted(d for d, _ in nearest.values())[:7]


def test_runs_return_only_names_that_can_fill_a_list():
    rng = random.Random(5)
    names = sorted({_word(rng, 14) for _ in range(600)})
    terms = sorted({_word(rng, 9) for _ in range(60)} - {""})
    limit = 5
    for known in (None, 2):
        asked = pd.DataFrame({"term": terms, "most": [known] * len(terms)})
        found = nearest_of_run(pd.DataFrame({"legal_name": names, "n": 1}), asked, limit)
        for term in terms:
            every = {name: _distance(term, name) for name in names}
            last = min(sorted(every.values())[limit - 1], known or len(term))
            got = dict(found[found["term"] == term][["head", "distance"]].itertuples(index=False))
            assert all(every[name] == distance for name, distance in got.items())
            assert {name for name, distance in every.items() if distance < last} <= set(got)
            assert len(got) < 2 * limit


def test_short_tables_are_listed_whole(spark):
    companies = spark.createDataFrame([("1", "ALFA"), ("2", ""), ("3", None)], "company_id string, legal_name string")
    terms = spark.createDataFrame([("ALFO",)], "term string")
    assert sorted(map(tuple, nearest_companies(companies, terms).collect())) == [("ALFO", "1", "ALFA", 1), ("ALFO", "2", "", 4)]
    assert nearest_companies(companies.limit(0), terms).count() == 0


def _request(request_id, name, tax_id=None, action=None, target_id=None):
    return (request_id, datetime(2024, 1, 1), tax_id, name, None, None, None, None, action, target_id)


def test_near_names_are_judged_after_one_shuffle_and_sort(spark):
    near = [("A", "a1", 1, 0), ("A", "a1", 1, 0), ("A", "a4", 1, 1), ("A", "a3", 2, 1), ("A", "a2", 0, 1), ("A", "a5", 1, 2), ("B", "b1", 0, 3), ("B", "b2", 1, 4)]
    kept = _still_near(spark.createDataFrame(near, "term string, head string, n long, distance int"), 2)
    # A's second company is at distance 1, where a2 counts none; B has fewer than two companies.
    assert sorted(map(tuple, kept.collect())) == [("A", "a1"), ("A", "a3"), ("A", "a4"), ("B", "b1"), ("B", "b2")]
    initial = kept._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert initial.count("Exchange") == initial.count("Sort ") == 1

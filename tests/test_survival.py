"""Survival of establishments against a plain count on made-up rows."""

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from firmlake.operators.survival import establishment_survival

from .test_register import BRANCH, _branch

AS_OF = date(2026, 12, 31)


def _anniversary(day, years):
    try:
        return day.replace(year=day.year + years)
    except ValueError:
        return day.replace(year=day.year + years, day=28)


def _expected(lives):
    counts = defaultdict(lambda: [0, 0])
    for activity, start, end in lives:
        year = 0
        while _anniversary(start, year + 1) <= AS_OF and (end is None or end >= _anniversary(start, year)):
            counts[activity, year][0] += 1
            counts[activity, year][1] += end is not None and end < _anniversary(start, year + 1)
            year += 1
    rows = {}
    for activity, year in sorted(counts, key=lambda k: (k[0] or "", k[1])):
        at_risk, closed = counts[activity, year]
        before = rows[activity, year - 1][2] if year else 1
        rows[activity, year] = (at_risk, closed, before * (1 - closed / at_risk))
    return rows


def test_survival_equals_a_plain_count(spark):
    rng = random.Random(5)
    day = lambda: rng.choice([date(2020, 2, 29), date(2024, 2, 29), date(2021, 2, 28), date(2026, 12, 31), date(2015, 1, 1) + timedelta(rng.randrange(4600))])
    rows, lives = [], []
    for k in range(400):
        start, end, activity = day(), rng.choice([None, day()]), rng.choice(["1", "2", None])
        rows.append(_branch(f"{k:08}", status="08 " if end else "02", changed=f"{end:%Y%m%d}" if end else "20200101", start=f"{start:%Y%m%d}", main=activity))
        if end is None or end >= start:
            lives.append((activity, start, end))
    rows += [rows[0], _branch("90000000", start="00000000"), _branch("90000001", status="08", changed=None)]
    found = establishment_survival(spark.createDataFrame(rows, BRANCH), AS_OF).collect()
    expected = _expected(lives)
    assert sorted((r.activity_code or "", r.year) for r in found) == sorted((activity or "", year) for activity, year in expected)
    for r in found:
        assert (r.at_risk, r.closed, r.surviving) == pytest.approx(expected[r.activity_code, r.year], rel=1e-12)

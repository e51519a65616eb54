"""Batch searches by name against the same searches run alone."""

import random

import pytest
from pyspark.sql import functions as F

from firmlake.operators import name_index
from firmlake.plans.registry import registry_from_tables, with_names
from tests.conftest import data_root

WORDS = ["PADARIA", "SAO", "JOÃO", "LTDA", "COMÉRCIO", "AB", "A", "ẞ", "100%", "X_Y", "", "B\\C", "ZZ", "LTDA LTDA"]
REQUEST = "request_id long, tax_id string, name string, action string"


def _registry(spark, n=2500):
    rng = random.Random(21)
    rows = [(f"{k:08d}", " ".join(rng.choices(WORDS, k=rng.randint(1, 4))) if k % 50 else None, rng.choice(["2062", "1", None])) for k in range(n)]
    rows += rows[:40]
    reg = registry_from_tables(spark, f"{data_root()}/sf0.001")
    companies = spark.createDataFrame(rows, "company_id string, legal_name string, legal_nature_code string")
    natures = spark.createDataFrame([("2062", "Limited"), ("1", "One"), ("1", "Again")], "code string, description string")
    return type(reg)(companies, reg.branches, reg.partners, reg.activities, reg.municipalities, natures)


def _alone(rows, name, limit):
    """The search in plain Python: wildcards matched by recursion."""

    def matches(term, text):
        if not term:
            return True
        if term[0] == "%":
            return any(matches(term[1:], text[k:]) for k in range(len(text) + 1))
        return bool(text) and term[0] in ("_", text[0]) and matches(term[1:], text[1:])

    found = [r for r in rows if r[1] is not None and matches(name.lower(), r[1].lower())]
    last = chr(0x10FFFF)
    return sorted(found, key=lambda r: (r[1].lower(), *(x if x is not None else last for x in r)))[:limit]


def test_no_key_holds_many_companies(spark, monkeypatch):
    monkeypatch.setattr(name_index, "BLOCK", 16)
    names = with_names(_registry(spark)).names
    assert names.rows.groupBy("block").count().agg(F.max("count")).first()[0] == 16
    assert names.rows.count() == 2540 - names.rows.filter("legal_name is null").count() - 51


def test_wildcard_terms_are_compared_with_few_names():
    compared = []

    class Names(list):
        def __getitem__(self, place):
            compared.append(place)
            return super().__getitem__(place)

    names = Names([f"comércio {k:04}" for k in range(3000)] + ["padaria silva"])
    asked, found = name_index._matches_in_order(names, ["%omérc", "%a_ia sil", "%none", "co_ércio 29"], 50)
    assert list(zip(asked, found)) == [(0, k) for k in range(50)] + [(1, 3000)] + [(3, k) for k in range(2900, 2950)]
    assert len(compared) == 101


def test_terms_without_candidates_need_no_pattern():
    name_index._pattern.cache_clear()
    terms = [f"%none {k}" for k in range(500)] + ["%silva"]
    assert name_index._matches_in_order(["padaria silva", "padaria"], terms, 50) == ([500], [0])
    assert name_index._pattern.cache_info().misses == 1

"""Activity suggestions: same choice as a direct computation, and better than guessing."""

import math
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from firmlake.operators import activity_model
from firmlake.operators.activity_model import TEST_VOCABULARY, predict, suggestion_accuracy, suggestions_from_others, train
from firmlake.plans.registry import registry_from_tables
from firmlake.operators.lookups import known_codes
from tests.conftest import data_root


def _words(name):
    return sorted({w for w in re.split(r"[^\w]+|_", name or "") if w})


def _brute_force(train_rows, names, alpha=1.0):
    docs = Counter(code for _, code in train_rows)
    counts = defaultdict(Counter)
    for name, code in train_rows:
        for w in _words(name):
            counts[code][w] += 1
    vocab = {w for c in counts.values() for w in c}
    out = {}
    for name in names:
        ws = [w for w in _words(name) if w in vocab]
        best = None
        for code in docs:
            total = sum(counts[code].values())
            score = math.log(docs[code]) + sum(
                math.log((counts[code][w] + alpha) / (total + alpha * len(vocab))) for w in ws
            )
            shared = sum(1 for w in ws if counts[code][w] > 0)
            key = (round(score, 9), shared, code)
            if best is None or key > best:
                best = key
        out[name] = best[2]
    return out


def test_matches_direct_computation(spark):
    # made-up trade names and codes for the test
    train_rows = [
        ("PADARIA PAO QUENTE", "1091101"), ("PADARIA CENTRAL", "1091101"), ("PAO E CIA", "1091101"),
        ("AUTO PECAS SUL", "4530703"), ("PECAS E ACESSORIOS", "4530703"), ("AUTO CENTER", "4520001"),
        ("MERCADO BOM PRECO", "4711302"), ("MERCADINHO DA VILA", "4711302"), ("MERCADO CENTRAL", "4711302"),
    ]
    names = ["PADARIA DO BAIRRO", "AUTO PECAS", "MERCADO", "NADA A VER", "CENTRAL", None]
    df = spark.createDataFrame(train_rows, "trade_name string, activity_code string")
    model = train(df)
    queries = spark.createDataFrame([(n,) for n in names], "trade_name string")
    got = {r["trade_name"]: r["suggested_code"] for r in predict(model, queries).collect()}
    assert got == _brute_force(train_rows, names)


def test_held_out_accuracy_on_names_that_carry_the_activity(spark):
    # made-up establishments: the activity shows in one word of the name, plus noise words
    import random

    rng = random.Random(3)
    activities = {"1091101": "PADARIA", "4530703": "PECAS", "4711302": "MERCADO", "8630504": "CLINICA"}
    noise = ["CENTRAL", "DO", "BAIRRO", "BOM", "NOVA", "SAO", "JOSE", "LTDA", "SUL", "NORTE"]
    rows = []
    for i in range(1200):
        code = rng.choice(list(activities)) if rng.random() < 0.7 else "1091101"
        parts = [activities[code]] if rng.random() < 0.8 else []
        parts += rng.sample(noise, 2)
        rows.append((i, " ".join(parts), code))
    df = spark.createDataFrame(rows, "id long, trade_name string, activity_code string")
    train_part, test_part = df.filter(F.col("id") % 5 != 0), df.filter(F.col("id") % 5 == 0)
    model = train(train_part)
    pred = predict(model, test_part)
    joined = test_part.join(pred, on="trade_name")
    hits = joined.filter(F.col("suggested_code") == F.col("activity_code")).count()
    baseline = test_part.filter(F.col("activity_code") == "1091101").count()
    assert joined.count() == test_part.count()
    assert hits > baseline + 0.2 * test_part.count(), (hits, baseline)


def test_every_unknown_establishment_gets_a_listed_code(spark):
    from firmlake.plans import jobs

    source = f"{data_root()}/sf0.01"
    reg = registry_from_tables(spark, source)
    out = jobs.activity_code_from_trade_name(spark, source)
    unknown = (
        reg.branches.select("company_id", "branch_no", "check_digits", "trade_name", "activity_code").distinct()
        .join(known_codes(reg.activities, "activity_code"), on="activity_code", how="left_anti")
    )
    assert out.count() == unknown.count()
    listed = known_codes(reg.activities, "suggested_code")
    assert out.join(listed, on="suggested_code", how="left_anti").count() == 0


def _suggested_alone(rows, company, name):
    """Naive Bayes in plain Python, from the rows of all other companies."""
    others = [(set(re.findall(r"\w+", n)), code) for c, n, code in rows if c != company]
    scores = {}
    known = {w for w in re.findall(r"\w+", name) if any(w in ws for ws, _ in others)}
    for code in {code for _, code in others}:
        docs = [ws for ws, c in others if c == code]
        total = sum(map(len, docs)) + TEST_VOCABULARY
        scores[code] = math.log(len(docs)) + sum(math.log(1 + sum(w in ws for ws in docs)) - math.log(total) for w in known)
    return max(scores.values()), scores


def test_accuracy_learns_from_all_other_companies(spark):
    rng = random.Random(17)
    hints = {"1": "PADARIA", "2": "PECAS", "3": "MERCADO", "4": "CLINICA"}  # made-up codes and names
    rows = []
    for _ in range(90):
        code = rng.choice("1112234")
        rows.append((f"{rng.randrange(30):08d}", " ".join([hints[code], *rng.sample(["BOM", "SUL", "SAO", "JOSE"], 2)]), code))
    labelled = spark.createDataFrame(rows, "company_id string, trade_name string, activity_code string")
    suggested = suggestions_from_others(labelled).collect()
    assert len(suggested) == len({(c, n) for c, n, _ in rows})
    for r in suggested:
        best, scores = _suggested_alone(rows, r.company_id, r.trade_name)
        assert scores[r.suggested_code] > best - 1e-9


def test_suggestions_do_not_depend_on_the_blocks_that_names_are_scored_in(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(f"{rng.randrange(12):08d}", " ".join(rng.sample(["PAO", "PECA", "LOJA", "SUL", "BOM"], 2)), rng.choice("1123")) for _ in range(40)]  # made up
    labelled = spark.createDataFrame(rows, "company_id string, trade_name string, activity_code string")
    whole = {tuple(r) for r in suggestions_from_others(labelled).collect()}
    monkeypatch.setattr(activity_model, "NAMES_AT_ONCE", 7)
    assert {tuple(r) for r in suggestions_from_others(labelled).collect()} == whole


def test_accuracy_of_three_filings(spark):
    filings = spark.createDataFrame([("1", "bakery a", "1"), ("2", " BAKERY b", "1 "), ("3", "shop", "2")], "company_id string, trade_name string, activity_code string")
    codes = spark.createDataFrame([("1", "x"), ("2", "y")], "code string, description string")
    found = {r.activity_code: r for r in suggestion_accuracy(filings, codes).collect()}
    assert found["1"].labelled == 2 and found["2"].labelled == 1
    assert sum(r.suggested for r in found.values()) == 3

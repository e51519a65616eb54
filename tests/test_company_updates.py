"""Arriving company records give one current record each, in any order and with any repeats."""

import random

from firmlake.streaming.updates import current_companies, fold_updates, start_company_merge, store_companies

from .test_register import COMPANY


def _record(company_id, name, lot, capital="1,0"):
    return (company_id, name, "2062", None, capital, "01", " ", lot)


def _current(rows):
    """The row of the highest lot, and of several there the least, NULL first."""
    best = {}
    for row in rows:
        order = (-row[7], tuple((v is not None, v or "") for v in row[:7]))
        best[row[0]] = min(best.get(row[0], (order, row)), (order, row), key=lambda x: x[0])
    return {c: (row[7], row[1] and row[1].strip().upper()) for c, (_, row) in best.items()}


def test_updates_in_any_order_across_restarts_and_folds(spark, scratch_dir):
    rng = random.Random(7)
    row = lambda top: _record(f"{rng.randrange(top):08}", rng.choice([None, " beta", "Alfa ", "gama"]), rng.randrange(6), rng.choice(["1,0", "2,5"]))
    stored, updates = [row(60) for _ in range(80)], [row(80) for _ in range(120)]
    table, inbox = f"{scratch_dir}/companies", f"{scratch_dir}/inbox"
    store_companies(spark.createDataFrame(stored, COMPANY), table)
    state = lambda: {r.company_id: (r.lot, r.legal_name) for r in current_companies(spark, table).collect()}
    assert state() == _current(stored)

    for k in range(4):
        arrived = updates[30 * k : 30 * (k + 1)] + updates[:5]
        spark.createDataFrame(arrived, COMPANY).coalesce(1).write.parquet(f"{inbox}/part-{k}")
        start_company_merge(spark, f"{inbox}/part-*", table, f"{scratch_dir}/progress").awaitTermination()
        assert state() == _current(stored + updates[: 30 * (k + 1)])
        if k % 2:
            fold_updates(spark, table)
            assert state() == _current(stored + updates[: 30 * (k + 1)])
    # A stopped run forgets which files it took in: all arrive once more.
    start_company_merge(spark, f"{inbox}/part-*", table, f"{scratch_dir}/fresh-progress").awaitTermination()
    assert state() == _current(stored + updates)
    assert current_companies(spark, table).count() == len(_current(stored + updates))

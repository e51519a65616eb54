"""Approximate statistics stay within their error bounds of the exact values."""

import math

from firmlake.plans import jobs
from tests.compare import duckdb_rows
from tests.conftest import data_root

BRANCHES = """
WITH branches AS (
    SELECT company_id, branch_no, check_digits,
           upper(trim(trade_name, ' ' || chr(160))) AS trade_name,
           upper(trim(state, ' ' || chr(160))) AS state
    FROM branch_extract
), partners AS (
    SELECT company_id, upper(trim(partner_name, ' ' || chr(160))) AS partner_name FROM partner_extract
)
"""


def test_distinct_partners_by_state_within_five_percent(spark):
    source = f"{data_root()}/sf0.01"
    sql = BRANCHES + """
    SELECT s.state, count(DISTINCT p.partner_name) FILTER (WHERE p.partner_name <> '') AS n
    FROM (SELECT DISTINCT state, company_id FROM branches) s
    LEFT JOIN partners p ON s.company_id = p.company_id
    GROUP BY s.state"""
    _, rows = duckdb_rows(source, sql)
    exact = {r[0]: r[1] for r in rows}
    got = {r["state"]: r["estimated_partners"] for r in jobs.approx_distinct_partners_by_state(spark, source).collect()}
    assert set(got) == set(exact)
    for state, n in exact.items():
        if n == 0:
            assert got[state] == 0
        else:
            assert abs(got[state] - n) <= 0.05 * n, (state, got[state], n)


def test_capital_quantiles_within_rank_bound(spark):
    source = f"{data_root()}/sf0.01"
    sql = """SELECT legal_nature_code, list_sort(list(CAST(replace(share_capital, ',', '.') AS DOUBLE)))
             FROM company_extract WHERE share_capital IS NOT NULL GROUP BY legal_nature_code"""
    _, rows = duckdb_rows(source, sql)
    values = {r[0]: r[1] for r in rows}
    out = jobs.approx_capital_quantiles_by_legal_nature(spark, source).collect()
    assert {r["legal_nature_code"] for r in out} == set(values)
    for r in out:
        v = values[r["legal_nature_code"]]
        n = len(v)
        assert r["companies"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= slack, (r, target)


def test_top_trade_names_within_bounds(spark):
    source = f"{data_root()}/sf0.01"
    sql = BRANCHES + """
    SELECT trade_name, count(*) FROM (SELECT DISTINCT trade_name, company_id, branch_no, check_digits
                                      FROM branches WHERE trade_name <> '') GROUP BY trade_name"""
    _, rows = duckdb_rows(source, sql)
    exact = dict(rows)
    total = sum(exact.values())
    kth = sorted(exact.values(), reverse=True)[19]
    got = {r["trade_name"]: r["estimated_branches"] for r in jobs.approx_top_trade_names(spark, source).collect()}
    assert len(got) <= 20
    for name, est in got.items():
        assert abs(est - exact[name]) <= 0.001 * total
        assert exact[name] >= kth - 0.002 * total
    for name, n in exact.items():
        if n > kth + 0.002 * total:
            assert name in got

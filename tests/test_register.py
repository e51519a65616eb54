"""The establishment register, id repair, ownership and suggestion tests on a few made-up rows."""

from datetime import date

import pytest

from firmlake.operators.activity_model import suggestion_accuracy
from firmlake.operators.id_repair import repaired_branches, unsound_branch_ids
from firmlake.operators.owners import company_owners
from firmlake.operators.register import activity_pairs, branch_stock_by_month, establishment_register
from firmlake.sources.registry_store import read_table, replace_table

BRANCH = (
    "company_id string, branch_no string, check_digits string, trade_name string, status_code string, status_date string, start_date string, "
    "activity_code string, secondary_activities string, district string, postal_code string, state string, municipality_code string, email string, lot int"
)
COMPANY = "company_id string, legal_name string, legal_nature_code string, responsible_role_code string, share_capital string, size_code string, federative_entity string, lot int"
LOOKUP = "code string, description string"


def _branch(company_id, branch_no="0001", digits="81", name=None, status="02", changed=None, start="20200115", main="1", more=None, district=None, state="SP", lot=0):
    return (company_id, branch_no, digits, name, status, changed, start, main, more, district, None, state, "7", None, lot)


@pytest.fixture(scope="module")
def branches(spark):
    rows = [
        _branch("11222333", name="old", lot=0),
        _branch("11222333", name="b", more=" 2 ,,3,2", lot=3),
        _branch("11222333", name=None, more=" 2 ,,3,2", lot=3),
        _branch("11222333", "0002", "62", status="08 ", changed="20200331", start="20200101", main=None, more="3,2", state=" sp"),
        _branch("11222333", "0003", "99", status="08", changed="00000000"),
        _branch("191", "0001", "00", start="20210230"),
        _branch("191", "0001", "00", start="20210230"),
    ]
    return spark.createDataFrame(rows, BRANCH)


def test_register_keeps_the_newest_record_of_each_establishment(spark, branches):
    companies = spark.createDataFrame(
        [("11222333", "Alfa", "9", None, "1,5", None, None, 0), ("11222333", "Beta", "9", None, "2,5", None, None, 1)], COMPANY
    )
    lookup = spark.createDataFrame([("1", "Y"), ("1", "X"), ("7", "VILA"), ("9", "Limitada")], LOOKUP)
    found = {(r.company_id, r.branch_no): r for r in establishment_register(branches, companies, lookup, lookup, lookup).collect()}
    assert len(found) == 4
    first = found["11222333", "0001"]
    assert (first.trade_name, first.legal_name, first.share_capital, first.legal_nature) == (None, "BETA", 2.5, "Limitada")
    assert (first.activity_name, first.municipality_name, first.secondary_activities) == ("X", "VILA", ["2", "3", "2"])
    assert (first.start_date, first.status_date) == (date(2020, 1, 15), None)
    orphan = found["191", "0001"]
    assert (orphan.legal_name, orphan.start_date, orphan.secondary_activities) == (None, None, [])


def test_stock_counts_each_establishment_once(branches):
    found = sorted(map(tuple, branch_stock_by_month(branches).collect()))
    assert found == [("SP", date(2020, 1, 1), 2, 0, 2), ("SP", date(2020, 3, 1), 0, 1, 1)]


def test_pairs_of_activities(branches):
    assert sorted(map(tuple, activity_pairs(branches).collect())) == [("1", "2", 1), ("1", "3", 1), ("2", "3", 2)]


def test_ids_get_their_zeros_back_only_if_the_check_digits_agree(spark):
    rows = [_branch("191", digits="91"), _branch("191", digits="91"), _branch("191", digits="00"), _branch("11222333"), _branch("11222333", digits="82")]
    branches = spark.createDataFrame(rows, BRANCH)
    companies = spark.createDataFrame([("00000191", *[None] * 6, 0)], COMPANY)
    found = sorted(map(tuple, unsound_branch_ids(branches, companies).collect()))
    assert found == [("11222333", "0001", "82", None, False, 1), ("191", "0001", "00", None, False, 1), ("191", "0001", "91", "00000191", True, 2)]
    stored = sorted(r.company_id for r in repaired_branches(branches).collect())
    assert stored == ["00000191", "00000191", "11222333", "11222333", "191"]


def test_owners_through_chains_and_circles(spark):
    ids = {k: str(k) * 8 for k in range(1, 6)}
    holdings = [(1, 2), (2, 3), (3, 1), (1, 3), (4, 1), (5, 5), (1, 2)]  # company, owner
    rows = [(ids[a], "1", ids[b] + "000100") for a, b in holdings] + [(ids[4], "2", ids[5] + "000100"), (ids[4], "1", "***123456**"), (ids[4], "1", None)]
    found = sorted(map(tuple, company_owners(spark.createDataFrame(rows, "company_id string, partner_type string, partner_doc string")).collect()))
    want = [(1, 2, 1), (1, 3, 1), (2, 1, 2), (2, 3, 1), (3, 1, 1), (3, 2, 2), (4, 1, 1), (4, 2, 2), (4, 3, 2)]
    assert found == [(ids[a], ids[b], n) for a, b, n in want]


def test_suggestions_are_tested_on_filings_of_other_companies(spark):
    rows = [(f"{k:08}", f" {'pão' if k % 2 else 'Ferro'} {k % 7}", f"{k % 2} ") for k in range(60)] + [("1", None, "0"), ("2", " ", "0"), ("3", "PÃO", "5")]
    filings = spark.createDataFrame(rows, "company_id string, trade_name string, activity_code string")
    found = sorted(map(tuple, suggestion_accuracy(filings, spark.createDataFrame([("0", "a"), ("1", "b")], LOOKUP)).collect()))
    assert found == [("0", 30, 30, 30), ("1", 30, 30, 30)]


def test_a_stored_table_has_only_its_new_content(spark, scratch_dir):
    replace_table(spark.range(3), scratch_dir)
    assert replace_table(spark.range(5), scratch_dir).count() == read_table(spark, scratch_dir).count() == 5


def test_owners_along_a_long_chain_and_a_circle(spark):
    holds = lambda k, owner: (f"{k:08d}", "1", f"{owner:08d}000100")
    rows = [holds(k, k + 1) for k in range(45)] + [holds(100 + k, 100 + (k + 1) % 7) for k in range(7)]
    found = company_owners(spark.createDataFrame(rows, "company_id string, partner_type string, partner_doc string")).collect()
    chain = {(a, b): b - a for a in range(46) for b in range(a + 1, 46)}
    circle = {(100 + a, 100 + b): (b - a) % 7 for a in range(7) for b in range(7) if a != b}
    assert {(int(r.company_id), int(r.owner_id)): r.steps for r in found} == chain | circle
    assert len(found) == len(chain) + len(circle)

"""Chosen dossiers, tax-id lookups, partner companies and lot changes on a few made-up rows."""

import os

import pytest
from firmlake.operators.changes import lot_changes
from firmlake.operators.dossier import dossiers
from firmlake.operators.establishments import branch_dossiers
from firmlake.plans.registry import Registry
from firmlake.sources.extracts import LAYOUTS, read_extract
from firmlake.sources.registry_store import current_snapshot, snapshot_path, write_registry


@pytest.fixture(scope="module")
def reg(spark):
    table = lambda rows, schema: spark.createDataFrame(rows, schema)
    lookup = "code string, description string"
    return Registry(
        companies=table(
            [("11222333", "ALFA", "2062", None, 10.0, None, None), ("00000001", "BETA", "9", None, None, None, None)],
            "company_id string, legal_name string, legal_nature_code string, responsible_role_code string, share_capital double, size_code string, federative_entity string",
        ),
        branches=table(
            [
                ("11222333", "0001", "81", "LOJA", "02", "1", None, "SP", "7"),
                ("11222333", "0002", "99", None, "08", "1", None, "RJ", "8"),
                ("99999999", "0001", "00", None, "02", "1", None, "SP", "7"),
            ],
            "company_id string, branch_no string, check_digits string, trade_name string, status_code string, activity_code string, district string, state string, municipality_code string",
        ),
        partners=table(
            [("11222333", "ANA", "49"), ("11222333", "ANA", "22"), ("11222333", "", "49"), ("77777777", "ANA", "49"), ("00000001", None, "49")],
            "company_id string, partner_name string, partner_role_code string",
        ),
        activities=table([("1", "Padaria")], lookup),
        municipalities=table([("7", "VILA NOVA"), ("8", "RIO")], lookup),
        legal_natures=table([("2062", "Limitada")], lookup),
    )


def test_chosen_dossiers_keep_companies_without_a_passing_branch(spark, reg):
    ids = spark.createDataFrame([("11222333",), ("11222333",), ("00000001",), ("55555555",), ("",), (None,)], "company_id string")
    found = {r.company_id: r for r in dossiers(reg, ids, state=" sp", municipality="nova", status="02").collect()}
    assert sorted(found) == ["00000001", "11222333"]
    assert [b.branch_no for b in found["11222333"].branches] == ["0001"]
    assert (found["11222333"].partner_count, found["00000001"].branches) == (3, [])
    assert sorted(dossiers(reg, ids).collect()) == sorted(dossiers(reg).collect())


def test_establishments_by_full_tax_id(spark, reg):
    typed = ["11.222.333/0001-81", " 11222333000181", "11222333000182", "11222333000343", "1122233300018", None, ""]
    lookups = spark.createDataFrame(list(enumerate(typed)), "lookup_id long, tax_id string")
    found = {r.lookup_id: r for r in branch_dossiers(reg, lookups).collect()}
    assert [found[k].outcome for k in range(7)] == ["dossier", "dossier", "invalid", "not_found", "invalid", "invalid", "invalid"]
    assert (found[0].legal_name, found[0].branch_count, found[0].partner_count) == ("ALFA", 1, 3)
    assert all(found[k][c] is None for k in range(2, 7) for c in ("company_id", "branches", "partner_count"))


def test_changes_between_consecutive_lots(spark):
    row = lambda company, name, capital, lot: (company, name, "1", "49", capital, "01", None, lot)
    rows = [
        row("1", "Alfa", "1,0", 0), row("1", " ALFA ", "1,00", 2), row("1", "Alfa", "2", 5), row("1", "Alfa", "1", 6),
        row("2", "Beta", None, 0), row("2", "Beta", None, 1), row("2", "Gama", None, 1), row("3", "Solo", "1", 4),
    ]
    schema = "company_id string, legal_name string, legal_nature_code string, responsible_role_code string, share_capital string, size_code string, federative_entity string, lot int"
    found = lot_changes(spark.createDataFrame(rows, schema)).collect()
    assert sorted(tuple(r)[:6] for r in found) == [("1", 2, 5, False, False, True), ("1", 5, 6, False, False, True), ("2", 0, 1, True, False, False)]


def test_a_wide_row_with_a_very_long_field_is_read(spark, scratch_dir):
    # The second row is wider than the first, and its last field is far longer than any real one.
    fields = ['"00000053"', '"A"', '"2062"', '"49"', '"1,0"', '"01"', '""']
    path = os.path.join(scratch_dir, "K3241.K03200Y1.D60314.EMPRECSV")
    with open(path, "w", encoding="latin-1") as f:
        f.write(";".join(fields) + "\r\n" + ";".join([*fields, '"' + "x" * 20_000 + '"']) + "\r\n")
    assert read_extract(spark, path, LAYOUTS["companies"]).count() == 2


def test_the_snapshot_completed_last_is_current(spark, reg, scratch_dir, monkeypatch):
    names = iter(["20260101T000000-b", "20260101T000000-a"])
    monkeypatch.setattr("firmlake.sources.registry_store.new_run_id", lambda: next(names))
    write_registry(reg, scratch_dir)
    write_registry(reg, scratch_dir)
    assert current_snapshot(spark, scratch_dir) == snapshot_path(scratch_dir, "20260101T000000-a")

"""A small hand-written registry read from real Latin-1 files, with its expected answers."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from firmlake.operators import dossier
from firmlake.plans.registry import registry_from_files, registry_from_tables
from tests.conftest import data_root

# Made-up registry rows for the test; unused positions are 'x' so a wrong offset shows.
COMPANIES = [
    '"00000053";" Padaria São João ";"2062";"49";"1000,50";"01";""',
    '"00000101";"PADARIA CENTRAL";"9999";"49";"0,00";"03";"  "',
    '"12345678";"Banco ""Azul""; Sul";"2046";"10";"15000000,00";"05";" União "',
    '"87654321";"ESCOLA DA PADARIA";"2062";"49";"";"01";""',
]
BRANCH_USED = [
    ("00000053", "0001", "10", " pão quente ", "02", "4721102", "centro", "sc", "8179"),
    ("00000053", "0001", "10", "PÃO QUENTE", "02", "4721102", "norte", "SC", "8179"),
    ("00000053", "0002", "00", "", "03", "0000000", "centro", "SP", "7107"),
    ("00000053", "0003", "91", " ", "08", "4721102", "centro", "SP", "0000"),
    ("12345678", "0001", "95", "azul", "04", "6204000", "centro", "SP", "7107"),
    ("99999999", "0001", "01", "órfã", "02", "6204000", "centro", "RJ", "7107"),
]
BRANCH_POSITIONS = [0, 1, 2, 4, 5, 11, 17, 19, 20]
PARTNER_USED = [
    ("00000053", " ana lima ", "49"),
    ("00000053", "ANA LIMA", "49"),
    ("00000053", "ANA LIMA", "22"),
    ("00000053", "", "22"),
    ("00000053", " ", "22"),
    ("12345678", "José Souza", "10"),
]
LOOKUPS = {
    "F.K03200$Z.D60314.NATJUCSV": ['"2062";"Sociedade Limitada"', '"2046";"Sociedade Anônima"'],
    "F.K03200$Z.D60314.MUNICCSV": ['"8179";"JOINVILLE"', '"7107";"SÃO PAULO"'],
    "F.K03200$Z.D60314.CNAECSV": ['"4721102";"Padaria"', '"6204000";"Consultoria"'],
}


def _line(values, width, positions):
    fields = ['"x"'] * width
    for pos, v in zip(positions, values):
        fields[pos] = '"' + v.replace('"', '""') + '"'
    return ";".join(fields)


def _write(folder, name, lines):
    with open(os.path.join(folder, name), "wb") as f:
        f.write(("\r\n".join(lines) + "\r\n").encode("latin-1"))


@pytest.fixture(scope="module")
def reg(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    _write(folder, "K3241.K03200Y1.D60314.EMPRECSV", COMPANIES)
    _write(folder, "K3241.K03200Y1.D60314.ESTABELE", [_line(r, 30, BRANCH_POSITIONS) for r in BRANCH_USED])
    _write(folder, "K3241.K03200Y1.D60314.SOCIOCSV", [_line(r, 11, [0, 2, 4]) for r in PARTNER_USED])
    for name, lines in LOOKUPS.items():
        _write(folder, name, lines)
    return registry_from_files(spark, folder)


def _ids(df):
    return sorted(r["company_id"] for r in df.collect())


def test_cleaned_companies(reg):
    rows = {r["company_id"]: r for r in reg.companies.collect()}
    assert rows["00000053"]["legal_name"] == "PADARIA SÃO JOÃO"
    assert rows["00000053"]["share_capital"] == 1000.5
    assert rows["00000101"]["federative_entity"] is None
    assert rows["12345678"]["legal_name"] == 'BANCO "AZUL"; SUL'
    assert rows["12345678"]["federative_entity"] == "União"
    assert rows["87654321"]["share_capital"] is None


def _branches(reg, **filters):
    df = dossier.company_branches(reg, **filters).filter(F.col("company_id") == "00000053")
    return sorted(r["branch_no"] for r in df.collect())


def test_branch_filters(reg):
    assert _branches(reg) == ["0001", "0002", "0003"]
    assert _branches(reg, state=" sp ") == ["0002", "0003"]
    assert _branches(reg, municipality="paulo") == ["0002"]
    assert _branches(reg, status="03") == ["0002"]
    assert _branches(reg, status=" 03") == []
    assert _branches(reg, activity=" 4721102 ") == ["0001", "0003"]


def test_partners_and_dossiers(reg):
    partners = sorted(
        (r["partner_name"], r["partner_role_code"])
        for r in dossier.company_partners(reg).filter(F.col("company_id") == "00000053").collect()
    )
    assert partners == [("", "22"), ("ANA LIMA", "22"), ("ANA LIMA", "49")]
    rows = {r["company_id"]: r for r in dossier.dossiers(reg).collect()}
    assert set(rows) == {"00000053", "00000101", "12345678", "87654321"}
    assert (rows["00000053"]["branch_count"], rows["00000053"]["partner_count"]) == (3, 3)
    assert (rows["00000101"]["branch_count"], rows["00000101"]["partner_count"]) == (0, 0)
    assert rows["00000101"]["branches"] == []


def test_branch_labels(reg):
    labels = {
        r["tax_id_label"]: (r["trade_name_label"], r["activity_label"], r["location_label"], r["status_label"])
        for r in dossier.branch_labels(reg).filter(F.col("company_id") == "00000053").collect()
    }
    assert labels == {
        "00000053/0001-10": ("PÃO QUENTE", "Padaria", "JOINVILLE / SC", "Ativa (02)"),
        "00000053/0002-00": ("---", "Descrição não disponível", "SÃO PAULO / SP", "03"),
        "00000053/0003-91": ("---", "Padaria", "0000 / SP", "Baixada (08)"),
    }


def test_company_labels(reg):
    labels = {r["company_id"]: (r["nature_label"], r["capital_label"]) for r in dossier.company_labels(reg).collect()}
    assert labels["00000053"] == ("2062 - Sociedade Limitada", "R$ 1000.5")
    assert labels["00000101"] == ("9999 - Não informada", "R$ 0.0")
    assert labels["12345678"] == ("2046 - Sociedade Anônima", "R$ 15000000.0")
    assert labels["87654321"][1] is None


def _requests(spark, rows):
    when = datetime.datetime(2026, 12, 1, tzinfo=datetime.timezone.utc)
    schema = ("request_id long, received_at timestamp, tax_id string, name string, state string, "
              "municipality string, status string, activity string, action string, target_id string")
    return spark.createDataFrame([(i, when, *r) for i, r in enumerate(rows)], schema)

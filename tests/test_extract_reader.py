"""Raw extract files: Latin-1, quoting, line breaks, wide and short rows."""

import os

import pytest

from firmlake.sources.extracts import COMPANY_LAYOUT, LEGAL_NATURE_LAYOUT, read_extract


def _write(path, text):
    with open(path, "wb") as f:
        f.write(text.encode("latin-1"))


def test_quotes_line_breaks_and_wide_rows(spark, tmp_path):
    # made-up rows: CRLF endings, a quoted line break, a field ending in a backslash, extra fields
    path = os.path.join(tmp_path, "F.K03200$Z.D60314.NATJUCSV")
    _write(path, '"1";"a ""b"""\r\n"2";"two\nlines"\r\n"3";"ends\\";"extra";"more"\r\n"4";"ç ß"\r\n')
    rows = sorted(tuple(r) for r in read_extract(spark, path, LEGAL_NATURE_LAYOUT).collect())
    assert rows == [("1", 'a "b"'), ("2", "two\nlines"), ("3", "ends\\"), ("4", "ç ß")]


def test_short_row_fails(spark, tmp_path):
    path = os.path.join(tmp_path, "K3241.K03200Y1.D60314.EMPRECSV")
    _write(path, '"1";"A";"2062";"49";"1,0";"01";""\n"2";"B";"2062"\n')
    with pytest.raises(Exception, match="fewer than 7 fields"):
        read_extract(spark, path, COMPANY_LAYOUT).collect()


def test_bad_capital_fails_the_load(spark, tmp_path):
    from firmlake.operators.cleaning import load_companies

    path = os.path.join(tmp_path, "K3241.K03200Y1.D60314.EMPRECSV")
    _write(path, '"1";"A";"2062";"49";"1.000,50";"01";""\n')
    with pytest.raises(Exception, match="unparseable share_capital"):
        load_companies(read_extract(spark, path, COMPANY_LAYOUT)).collect()


def test_empty_and_blank_fields(spark, tmp_path):
    path = os.path.join(tmp_path, "K3241.K03200Y1.D60314.EMPRECSV")
    _write(path, '"1";"";"2062";;"1,5";"01";"  "\n')
    row = read_extract(spark, path, COMPANY_LAYOUT).collect()[0]
    assert row["legal_name"] is None and row["responsible_role_code"] is None
    assert row["federative_entity"] == "  "

"""Archive audit: sound, damaged and missing ZIPs."""

import io
import zipfile

import pyarrow.parquet as pq

from firmlake.sources.archives import archives_to_refetch, audit_archives, zip_is_sound
from tests.conftest import data_root


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def _flip_member_byte(data: bytes) -> bytes:
    # made-up damage for the test: flip one byte inside the compressed member
    i = 40
    return data[:i] + bytes([data[i] ^ 0xFF]) + data[i + 1 :]


def test_zip_checks():
    sound = _zip({"A.EMPRECSV": b'"00000001";"PADARIA"\n' * 200})
    assert zip_is_sound(sound)
    assert not zip_is_sound(sound[: len(sound) // 2])
    assert not zip_is_sound(b"<html><body>error</body></html>")
    assert not zip_is_sound(b"")
    assert not zip_is_sound(_flip_member_byte(sound))


def test_audit_reports_every_expected_name(spark):
    sound = _zip({"x": b"abc" * 100})
    rows = [
        ("Companies0.zip", sound),
        ("Companies1.zip", sound[:30]),
        ("companies2.zip", sound),  # wrong case: not the expected name
        ("notes.txt", b"hello"),
    ]
    df = spark.createDataFrame(rows, "file_name string, content binary")
    got = dict(audit_archives(df, ["Companies0.zip", "Companies1.zip", "Companies2.zip"]).collect())
    assert got == {"Companies0.zip": "ok", "Companies1.zip": "corrupt", "Companies2.zip": "missing"}
    refetch = dict(archives_to_refetch(df, ["Companies0.zip", "Companies1.zip", "Companies2.zip"]).collect())
    assert refetch == {"Companies1.zip": "corrupt", "Companies2.zip": "missing"}


def test_audit_matches_direct_check(spark):
    from firmlake.plans import jobs

    path = f"{data_root()}/sf0.01/archive_files.parquet"
    table = pq.read_table(path).to_pylist()
    direct = {r["file_name"]: ("ok" if zip_is_sound(r["content"]) else "corrupt") for r in table}
    got = dict(jobs.audit_archives(spark, f"{data_root()}/sf0.01").collect())
    for name, status in got.items():
        assert status == direct.get(name, "missing")
    assert len(got) == 33

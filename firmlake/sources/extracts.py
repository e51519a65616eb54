"""Raw registry extracts.

The registry publishes headerless, ';'-separated, Latin-1 text files, one per
lot and entity, with every field read as text. Files may be wider than the
fields the registry uses; a row too short for them fails the read.

The same extracts also exist as Parquet tables with the fields in file order
and a ``lot`` column; :func:`read_extract_table` reads those.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence, Union

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmlake.sources.records import records, text_lines


@dataclass(frozen=True)
class ExtractLayout:
    """Where an entity's fields sit in its raw file."""

    suffix: str  # file name suffix used by the registry
    positions: dict  # output column -> zero-based field position

    @property
    def min_width(self) -> int:
        return max(self.positions.values()) + 1


# Field positions of the six extracts, zero-based, as the registry lays them out.
COMPANY_LAYOUT = ExtractLayout(
    "EMPRECSV",
    {
        "company_id": 0,
        "legal_name": 1,
        "legal_nature_code": 2,
        "responsible_role_code": 3,
        "share_capital": 4,
        "size_code": 5,
        "federative_entity": 6,
    },
)
BRANCH_LAYOUT = ExtractLayout(
    "ESTABELE",
    {
        "company_id": 0,
        "branch_no": 1,
        "check_digits": 2,
        "trade_name": 4,
        "status_code": 5,
        "activity_code": 11,
        "district": 17,
        "state": 19,
        "municipality_code": 20,
    },
)
PARTNER_LAYOUT = ExtractLayout(
    "SOCIOCSV", {"company_id": 0, "partner_name": 2, "partner_role_code": 4}
)
ACTIVITY_LAYOUT = ExtractLayout("CNAECSV", {"code": 0, "description": 1})
MUNICIPALITY_LAYOUT = ExtractLayout("MUNICCSV", {"code": 0, "description": 1})
LEGAL_NATURE_LAYOUT = ExtractLayout("NATJUCSV", {"code": 0, "description": 1})

LAYOUTS = {
    "companies": COMPANY_LAYOUT,
    "branches": BRANCH_LAYOUT,
    "partners": PARTNER_LAYOUT,
    "activities": ACTIVITY_LAYOUT,
    "municipalities": MUNICIPALITY_LAYOUT,
    "legal_natures": LEGAL_NATURE_LAYOUT,
}

# Field names of the branch extract, in file order (30 fields).
BRANCH_FIELDS = [
    "company_id", "branch_no", "check_digits", "head_office_flag", "trade_name",
    "status_code", "status_date", "status_reason", "foreign_city", "country_code",
    "start_date", "activity_code", "secondary_activities", "street_type", "street",
    "street_number", "complement", "district", "postal_code", "state",
    "municipality_code", "phone_area_1", "phone_1", "phone_area_2", "phone_2",
    "fax_area", "fax", "email", "special_status", "special_status_date",
]

CORRUPT_COLUMN = "_raw_record"

CSV_OPTIONS = {
    "sep": ";",
    "header": "false",
    "encoding": "ISO-8859-1",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

Paths = Union[str, Sequence[str]]


def _as_list(paths: Paths) -> list:
    return [paths] if isinstance(paths, str) else list(paths)


def positional_schema(width: int, corrupt: bool = True) -> T.StructType:
    fields = [T.StructField(f"_c{i}", T.StringType(), True) for i in range(width)]
    if corrupt:
        fields.append(T.StructField(CORRUPT_COLUMN, T.StringType(), True))
    return T.StructType(fields)


def field_count(raw: "F.Column") -> "F.Column":
    """Number of ';'-separated fields in a raw record, quoted ';' not counted."""
    unquoted = F.regexp_replace(raw, r'"[^"]*"', "")
    return F.length(unquoted) - F.length(F.replace(unquoted, F.lit(";"), F.lit(""))) + 1


def file_width(spark: SparkSession, paths: Paths, multi_line: bool = True) -> int:
    """Field count of the first record, as Spark infers it for a headerless file."""
    probe = spark.read.options(**CSV_OPTIONS).option("multiLine", multi_line).csv(_as_list(paths))
    return len(probe.columns)


def read_extract(
    spark: SparkSession,
    paths: Paths,
    layout: ExtractLayout,
    multi_line: bool = True,
    width: int | None = None,
) -> DataFrame:
    """Read raw extract files of one entity, every field as text.

    Lots are passed as several paths (or a glob) and are concatenated without
    de-duplication. Returns the layout's columns by name. ``multi_line`` keeps
    quoted line breaks inside a record. Large files are parsed by several tasks
    either way; only files that do hold such breaks have their lines shuffled.
    Pass False for files known to hold none, which saves the look for them. A
    row with fewer fields than the layout uses fails the job; wider rows keep
    their first fields.
    """
    width = max(width or file_width(spark, paths, multi_line), layout.min_width)
    options = CSV_OPTIONS | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN}
    lines = text_lines(spark, _as_list(paths), CSV_OPTIONS["encoding"]) if multi_line else None
    if lines is None or lines.filter("turn = 1").isEmpty():
        raw = spark.read.options(**options).schema(positional_schema(width)).csv(_as_list(paths))
    else:
        fields = F.from_csv("record", positional_schema(width).simpleString().removeprefix("struct<").removesuffix(">").replace(":", " "), options | {"multiLine": "true"})
        raw = records(lines).select(fields.alias("fields")).select("fields.*")
    record = F.col(CORRUPT_COLUMN)
    too_short = record.isNotNull() & (field_count(record) < layout.min_width)
    first = min(layout.positions, key=layout.positions.get)
    columns = []
    for name, pos in layout.positions.items():
        value = F.col(f"_c{pos}")
        if name == first:
            value = F.when(
                too_short,
                F.raise_error(F.concat(F.lit(f"extract row has fewer than {layout.min_width} fields: "), record)),
            ).otherwise(value)
        columns.append(value.alias(name))
    return raw.select(*columns)


def read_extract_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one raw extract kept as a Parquet table ``<source_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


def extract_glob(extract_dir: str, entity: str, lot: int | None = None) -> str:
    """Registry file-name convention: lots are numbered ``Y<lot>.`` in entity file names."""
    layout = LAYOUTS[entity]
    if entity in ("companies", "branches", "partners") and lot is not None:
        return f"{extract_dir.rstrip('/')}/*Y{int(lot)}.*.{layout.suffix}"
    return f"{extract_dir.rstrip('/')}/*.{layout.suffix}"

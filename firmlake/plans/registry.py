"""The six registry tables as one bundle, from raw extracts or a stored snapshot."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Iterable, Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.operators.cleaning import load_branches, load_companies, load_lookup, load_partners
from firmlake.operators.name_index import NameIndex, write_name_index
from firmlake.session import fresh_dir
from firmlake.sources.extracts import (
    LAYOUTS,
    extract_glob,
    read_extract,
    read_extract_table,
)

# Parquet extract table of each stored table.
EXTRACT_TABLES = {
    "companies": "company_extract",
    "branches": "branch_extract",
    "partners": "partner_extract",
    "activities": "activity_codes",
    "municipalities": "municipality_codes",
    "legal_natures": "legal_nature_codes",
}


@dataclass(frozen=True)
class Registry:
    """Cleaned companies, branches and partners plus the three code lookups.

    ``names`` is an index of the companies' names, if one is stored.
    """

    companies: DataFrame
    branches: DataFrame
    partners: DataFrame
    activities: DataFrame
    municipalities: DataFrame
    legal_natures: DataFrame
    names: Optional[NameIndex] = None

    def tables(self) -> dict:
        return {
            "companies": self.companies,
            "branches": self.branches,
            "partners": self.partners,
            "activities": self.activities,
            "municipalities": self.municipalities,
            "legal_natures": self.legal_natures,
        }


def with_names(reg: Registry) -> Registry:
    """The registry with an index of its companies' names; one is written if there is none.

    Call it once before several batches of searches, so that they share it.
    """
    if reg.names:
        return reg
    return replace(reg, names=write_name_index(reg.companies, fresh_dir(reg.companies.sparkSession, "company-names")))


def _lot_filter(df: DataFrame, lots: Optional[Iterable[int]]) -> DataFrame:
    if lots is None:
        return df
    return df.filter(F.col("lot").isin([int(x) for x in lots]))


def registry_from_tables(
    spark: SparkSession,
    source_dir: str,
    lots: Optional[Iterable[int]] = None,
    keep_lot: bool = False,
) -> Registry:
    """Clean the Parquet extract tables under ``source_dir`` (lazily).

    ``lots`` limits the three entity extracts to those lot numbers; lookups are
    always whole. ``keep_lot`` carries the lot number into the entity tables.
    """
    lots = list(lots) if lots is not None else None

    def entity(name):
        return _lot_filter(read_extract_table(spark, source_dir, EXTRACT_TABLES[name]), lots)

    def lookup(name):
        return load_lookup(read_extract_table(spark, source_dir, EXTRACT_TABLES[name]))

    return Registry(
        companies=load_companies(entity("companies"), keep_lot),
        branches=load_branches(entity("branches"), keep_lot),
        partners=load_partners(entity("partners"), keep_lot),
        activities=lookup("activities"),
        municipalities=lookup("municipalities"),
        legal_natures=lookup("legal_natures"),
    )


def registry_from_files(
    spark: SparkSession,
    extract_dir: str,
    lots: Optional[Iterable[int]] = None,
    multi_line: bool = True,
) -> Registry:
    """Clean raw extract files under ``extract_dir`` (lazily).

    Files follow the registry naming: entity files end in EMPRECSV, ESTABELE
    and SOCIOCSV with the lot as ``Y<lot>.`` in the name; lookups end in
    CNAECSV, MUNICCSV and NATJUCSV. ``lots`` picks which entity lots to read.
    """
    def files(name):
        if lots is None or name not in ("companies", "branches", "partners"):
            return [extract_glob(extract_dir, name)]
        return [extract_glob(extract_dir, name, lot) for lot in lots]

    def raw(name):
        return read_extract(spark, files(name), LAYOUTS[name], multi_line=multi_line)

    return Registry(
        companies=load_companies(raw("companies")),
        branches=load_branches(raw("branches")),
        partners=load_partners(raw("partners")),
        activities=load_lookup(raw("activities")),
        municipalities=load_lookup(raw("municipalities")),
        legal_natures=load_lookup(raw("legal_natures")),
    )

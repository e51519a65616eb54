"""Establishments looked up by their full 14-digit tax id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.operators.dossier import (
    BRANCH_FIELDS,
    chosen_companies,
    company_branches,
    company_headers,
    company_partners,
    nest_partners,
    with_counts,
)
from firmlake.plans.registry import Registry
from firmlake.schema import HEADER_COLUMNS

# Weights of the digits before each of the two check digits.
FIRST_CHECK = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_CHECK = (6, *FIRST_CHECK)


def _check_digit(digits: Column, weights: tuple) -> Column:
    """0 when the weighted sum leaves less than 2 modulo 11, else 11 minus the rest."""
    total = sum((F.substring(digits, k + 1, 1).cast("int") * w for k, w in enumerate(weights)), F.lit(0))
    rest = total % 11
    return F.when(rest < 2, 0).otherwise(11 - rest)


def tax_id_is_valid(digits: Column) -> Column:
    """Whether a string of digits is a tax id with both check digits right."""
    first = F.substring(digits, 13, 1).cast("int") == _check_digit(digits, FIRST_CHECK)
    second = F.substring(digits, 14, 1).cast("int") == _check_digit(digits, SECOND_CHECK)
    return F.when(F.length(digits) == 14, first & second).otherwise(F.lit(False))


def branch_dossiers(reg: Registry, lookups: DataFrame) -> DataFrame:
    """The establishment, header and partners behind each typed tax id.

    ``lookups`` has ``lookup_id`` and ``tax_id`` as typed. The outcome is
    'invalid' when it isn't 14 digits with right check digits, 'not_found' when
    no establishment has that id and number, else 'dossier'; stored check
    digits don't matter. Only looked-up companies are read from the registry's
    tables past their scans.
    """
    digits = F.regexp_replace(F.coalesce("tax_id", F.lit("")), "[^0-9]", "")
    typed = lookups.select("lookup_id", digits.alias("digits")).select(
        "lookup_id",
        F.when(tax_id_is_valid(F.col("digits")), F.substring("digits", 1, 8)).alias("company_id"),
        F.when(tax_id_is_valid(F.col("digits")), F.substring("digits", 9, 4)).alias("branch_no"),
    )
    valid, invalid = typed.filter("company_id is not null"), typed.filter("company_id is null")
    chosen = chosen_companies(reg, valid)
    places = valid.select("company_id", "branch_no").distinct()
    branches = company_branches(chosen).join(places, on=["company_id", "branch_no"], how="left_semi")
    nested = branches.groupBy("company_id", "branch_no").agg(F.collect_list(F.struct(*BRANCH_FIELDS)).alias("branches"))
    full = with_counts(
        nested.join(company_headers(chosen), on="company_id", how="left").join(
            nest_partners(company_partners(chosen)), on="company_id", how="left"
        )
    ).withColumn("found", F.lit(True))
    details = [c for c in HEADER_COLUMNS if c != "company_id"] + ["branches", "partners", "branch_count", "partner_count"]
    found = valid.join(full, on=["company_id", "branch_no"], how="left").select(
        "lookup_id",
        F.when(F.col("found"), "dossier").otherwise("not_found").alias("outcome"),
        *[F.when(F.col("found"), F.col(c)).alias(c) for c in ("company_id", "branch_no")],
        *details,
    )
    return found.unionByName(invalid.select("lookup_id", F.lit("invalid").alias("outcome")), allowMissingColumns=True)

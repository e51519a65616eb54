"""Text cleaning and parsing of raw registry fields.

Every function takes and returns a Column and is built from Spark's own
expressions, so cleaning stays inside whole-stage code generation.
"""

from __future__ import annotations

from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrValue = Union[Column, str, None]

# Characters stripped from both ends of a field: space and no-break space.
TRIM_CHARACTERS = " \u00a0"

# A share capital parses when, after commas become dots and outer spaces go,
# it is an optional sign, digits, and optionally a dot and digits, with at
# least one digit somewhere.
CAPITAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def trim_spaces(c: Column) -> Column:
    """Strip spaces and no-break spaces from both ends; tabs stay."""
    return F.btrim(c, F.lit(TRIM_CHARACTERS))


def upper_full(c: Column) -> Column:
    """Full Unicode upper case that keeps a sharp s as one capital letter.

    Java upper-cases 'ß' to 'SS'; the registry keeps it as 'ẞ' (U+1E9E).
    """
    return F.upper(F.translate(c, "ß", "ẞ"))


def clean_text(c: Column, upper: bool = True) -> Column:
    """Trim, then upper-case. Blank text becomes '', NULL stays NULL."""
    trimmed = trim_spaces(c)
    return upper_full(trimmed) if upper else trimmed


def blank_to_null(c: Column) -> Column:
    """Trim, then turn '' into NULL; case is kept."""
    return F.nullif(trim_spaces(c), F.lit(""))


def _capital_text(c: Column) -> Column:
    return F.btrim(F.replace(c, F.lit(","), F.lit(".")), F.lit(" "))


def capital_parses(c: Column) -> Column:
    """True when a raw share capital is NULL or reads as a number."""
    return c.isNull() | _capital_text(c).rlike(CAPITAL_PATTERN)


def parse_decimal_comma(c: Column, column_name: str = "share_capital") -> Column:
    """'1000,50' -> 1000.5. Unparseable text fails the job instead of becoming NULL.

    The check does not depend on ANSI mode, so a session with ANSI off still
    refuses to load a capital such as '1.000,50'.
    """
    bad = F.raise_error(
        F.concat(F.lit(f"unparseable {column_name}: '"), c, F.lit("'"))
    )
    return F.when(capital_parses(c), _capital_text(c).cast("double")).otherwise(bad)


def base_id(c: Column) -> Column:
    """First eight ASCII digits of a formatted tax id: '12.345.678/0001-95' -> '12345678'."""
    return F.substring(F.regexp_replace(c, "[^0-9]", ""), 1, 8)


def is_off(c: Column) -> Column:
    """A search or filter term is off when it is NULL or ''."""
    return c.isNull() | (c == F.lit(""))


def as_column(v: ColumnOrValue) -> Column:
    """Literal parameters and per-row columns are handled alike."""
    if isinstance(v, Column):
        return v
    return F.lit(v).cast("string")


def like_literal(c: Column) -> Column:
    """Make a backslash literal in a LIKE pattern; '%' and '_' stay wildcards."""
    return F.replace(c, F.lit("\\"), F.lit("\\\\"))

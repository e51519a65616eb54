"""Column expressions used by the registry jobs; all run inside Spark's codegen."""
from firmlake.functions.text import (
    base_id,
    blank_to_null,
    capital_parses,
    clean_text,
    is_off,
    like_literal,
    parse_decimal_comma,
    trim_spaces,
    upper_full,
)

__all__ = [
    "base_id",
    "blank_to_null",
    "capital_parses",
    "clean_text",
    "is_off",
    "like_literal",
    "parse_decimal_comma",
    "trim_spaces",
    "upper_full",
]

"""Scalar Column functions: strict parsing of raw text, money arithmetic, strings."""

from saleslake.functions.money import added, revenue
from saleslake.functions.parsing import (
    MDY_PATTERN,
    NUMBER_PATTERN,
    element,
    is_finite,
    join_parts,
    midpoint,
    parse_mdy,
    read_number,
    read_price,
    read_quantity,
    token,
    utc_date,
)

__all__ = [
    "MDY_PATTERN",
    "NUMBER_PATTERN",
    "added",
    "element",
    "is_finite",
    "join_parts",
    "midpoint",
    "parse_mdy",
    "read_number",
    "read_price",
    "read_quantity",
    "revenue",
    "token",
    "utc_date",
]

"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark's built-in functions,
so it runs inside whole-stage code generation with no Python per row.
"""

from cargopulse.functions.text import MISSING_TOKENS, PY_WHITESPACE, null_missing, strip_text
from cargopulse.functions.numbers import (
    exact_sum,
    is_nan_text,
    parse_number,
    round_half_even,
    round_pct_tenths,
    to_double_or_null,
)
from cargopulse.functions.dates import parse_ymd, utc_date, utc_hour

__all__ = [
    "MISSING_TOKENS",
    "PY_WHITESPACE",
    "null_missing",
    "strip_text",
    "exact_sum",
    "is_nan_text",
    "parse_number",
    "round_half_even",
    "round_pct_tenths",
    "to_double_or_null",
    "parse_ymd",
    "utc_date",
    "utc_hour",
]

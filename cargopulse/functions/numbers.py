"""Number parsing and rounding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with an optional sign and exponent: 12, -0.5, .5, 5., 1e3.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# "nan" in any case, with an optional sign.
NAN_PATTERN = r"^(?i)[+-]?nan$"

# Precision used for exact money sums: 28 integer and 10 fractional digits.
MONEY_DECIMAL = "decimal(38,10)"


def parse_number(text: Column) -> Column:
    """The double value of numeric text, or null when it is not a number.

    Text that Spark's cast would accept but that is not a decimal number
    (``1d``, ``inf``, ``1,250``) gives null; very large exponents give
    infinity.
    """
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def is_nan_text(text: Column) -> Column:
    """True for text that spells nan in any case."""
    return F.coalesce(text.rlike(NAN_PATTERN), F.lit(False))


def to_double_or_null(text: Column) -> Column:
    """Numeric text as a double; nan text and non-numbers give null."""
    return parse_number(text)


def exact_sum(c: Column) -> Column:
    """Sum of a double column without floating-point drift.

    Summing as a wide decimal makes the result independent of how rows are
    split into partitions and of the order partial sums are combined.
    """
    return F.sum(c.cast(MONEY_DECIMAL))


def whole_sum(c: Column) -> Column:
    """Sum of a long column that cannot overflow, as a wide decimal."""
    return F.sum(c.cast("decimal(20,0)"))


# Amounts below this are summed exactly; a sum of 10 billion of them still fits the decimal.
EXACT_BELOW = 1e17


def amount_sum(c: Column) -> Column:
    """Sum of a double column of any size, as a double; null without values.

    Ordinary amounts are summed exactly. Amounts too large for the decimal,
    infinity and NaN are summed as doubles, so they show in the total instead
    of failing the job or counting as nothing.
    """
    fits = F.abs(c) < EXACT_BELOW
    exact = F.sum(F.when(fits, c).cast(MONEY_DECIMAL)).cast("double")
    rest = F.sum(F.when(~fits, c))
    return F.when(rest.isNull(), exact).otherwise(rest + F.coalesce(exact, F.lit(0.0)))


def round_half_even(c: Column, places: int) -> Column:
    """Round to ``places`` decimals, on the exact binary value, halves to even.

    ``format_number`` rounds the double's exact binary expansion with
    half-even, so 2.675 (stored as 2.67499...) gives 2.67 and 0.125 gives
    0.12. Adding 0.0 turns a negative zero into zero. Infinity and NaN stay.
    """
    rounded = F.regexp_replace(F.format_number(c, places), ",", "").try_cast("double") + F.lit(0.0)
    return F.when(F.abs(c) < float("inf"), rounded).otherwise(c)


def round_pct_tenths(c: Column) -> Column:
    """Round a percentage to one place by scaling: rint(x * 10) / 10."""
    return F.rint(c * F.lit(10.0)) / F.lit(10.0) + F.lit(0.0)

"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that a CSV reader treats as missing, compared exactly.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Every character Python's str.strip() removes by default (str.isspace()):
# tab, line feed, vertical tab, form feed, carriage return, the four
# information separators, space, next line, no-break space, Ogham space mark,
# en quad to hair space, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.
PY_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_text(c: Column) -> Column:
    """Remove outer Unicode white space, keeping case and inner spaces."""
    return F.btrim(c, F.lit(PY_WHITESPACE))


def null_missing(c: Column) -> Column:
    """Null when the value is exactly one of the missing-value tokens."""
    return F.when(~c.isin(*MISSING_TOKENS), c)

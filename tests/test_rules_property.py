"""Random text through the cleaning rules, checked against plain Python.

Python's own ``str.strip``, ``float`` and ``datetime.date`` state the rules
independently of the Spark expressions; each example is a batch of random
fields evaluated in one DataFrame.
"""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cargopulse.functions.text import MISSING_TOKENS
from cargopulse.operators import quality

AS_OF = dt.date(2025, 1, 1)
ALPHABET = "0123456789.eE+-naifNAIF@xyz/:, \t\n\xa0 　\x1c"
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
EMAIL = re.compile(r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}")

texts = st.one_of(
    st.none(),
    st.sampled_from(MISSING_TOKENS),
    st.text(alphabet=ALPHABET, max_size=12),
    st.dates(min_value=dt.date(1, 1, 1)).map(lambda d: f"{d.year:04d}-{d.month}-{d.day:02d}"),
    st.from_regex(r"\A[ \t]?[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ \xa0]?\Z"),
    st.floats(allow_nan=True).map(repr),
)


def clean_text(v):
    if v is None or v in MISSING_TOKENS:
        return None
    return v.strip()


def number(v):
    return float(v) if v is not None and NUMBER.fullmatch(v) else None


def python_reasons(shipment_id, email, cost, date, delay):
    s, e, c, d, y = (clean_text(x) for x in (shipment_id, email, cost, date, delay))
    codes = []
    if s is None or s == "":
        codes.append("MISSING_SHIPMENT_ID")
    if e is None or not EMAIL.fullmatch(e):
        codes.append("INVALID_EMAIL")
    cn = number(c)
    if not (c is None or re.fullmatch(r"(?i)[+-]?nan", c) or (cn is not None and 0 <= cn <= 10000)):
        codes.append("INVALID_COST")
    day = None
    if d is not None and re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", d):
        y_, m_, d_ = (int(x) for x in d.split("-"))
        try:
            day = dt.date(y_, m_, d_)
        except ValueError:
            day = None
    if day is None:
        codes.append("INVALID_DELIVERY_DATE")
    elif day > AS_OF:
        codes.append("FUTURE_DELIVERY_DATE")
    yn = number(y)
    if yn is None or not math.isfinite(yn):
        codes.append("INVALID_DELAY")
    elif math.trunc(yn) < 0:
        codes.append("NEGATIVE_DELAY")
    return ";".join(codes)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(texts, texts, texts, texts, texts), min_size=50, max_size=120))
def test_rules_agree_with_python(spark, rows):
    fields = quality.SHIPMENT_CSV_FIELDS
    data = [
        tuple({"shipment_id": a, "carrier_email": b, "cost_usd": c, "est_delivery": d, "delay_days": e}.get(f, "x")
              for f in fields)
        for a, b, c, d, e in rows
    ]
    df = spark.createDataFrame(data, ", ".join(f"{f} string" for f in fields))
    judged = quality.assess_shipments(df, AS_OF).collect()
    for (a, b, c, d, e), row in zip(rows, judged):
        assert row["rejection_reasons"] == python_reasons(a, b, c, d, e), (a, b, c, d, e)
        assert row["shipment_id"] == clean_text(a)

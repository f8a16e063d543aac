"""Boundary values of the cleaning rules, validation checks and rounding.

Each test builds its own small rows, including odd ones (padding, tabs,
no-break spaces, tokens, impossible dates), and checks the exact outcome.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cargopulse.functions.numbers import round_half_even, round_pct_tenths
from cargopulse.functions.text import PY_WHITESPACE
from cargopulse.operators import quality, registry, reports

FIELDS = quality.SHIPMENT_CSV_FIELDS
GOOD = {
    "shipment_id": "SH001", "carrier": "DHL", "status": "delivered", "carrier_email": "ops@dhl.example",
    "origin": "Mumbai", "destination": "Delhi", "est_delivery": "2024-03-01", "delay_days": "0",
    "cost_usd": "100.50",
}


def judge(spark, field, values, as_of="2025-01-01"):
    rows = [tuple(v if c == field else GOOD[c] for c in FIELDS) for v in values]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in FIELDS))
    return [r["rejection_reasons"] for r in quality.assess_shipments(df, as_of).collect()]


def test_python_whitespace_set():
    import sys

    assert PY_WHITESPACE == "".join(chr(i) for i in range(sys.maxunicode + 1) if chr(i).isspace())


def test_strip_and_tokens(spark):
    rows = [("  SH1\t",), ("NA",), (" NA ",), ("",), ("　",), (None,)]
    df = spark.createDataFrame(rows, "shipment_id string")
    got = [r[0] for r in quality.strip_fields(df, ("shipment_id",)).collect()]
    assert got == ["SH1", None, "NA", None, "", None]
    # Stripping is idempotent; tokens are matched before stripping, so a
    # padded token such as " NA " is kept as text on the first pass.
    from cargopulse.functions.text import strip_text

    twice = df.select(strip_text(strip_text(F.col("shipment_id"))).alias("s"))
    once = df.select(strip_text(F.col("shipment_id")).alias("s"))
    assert twice.collect() == once.collect()


def test_rule_missing_id(spark):
    assert judge(spark, "shipment_id", ["  SH1 ", None, "", "  ", "\t"]) == [
        "", "MISSING_SHIPMENT_ID", "MISSING_SHIPMENT_ID", "MISSING_SHIPMENT_ID", "MISSING_SHIPMENT_ID",
    ]


def test_rule_email(spark):
    ok = [" ops@dhl.example ", "a+b@x.co", "a@b..co"]
    bad = [None, "a@b", "a@b.c", "a b@x.co", "no-at-sign"]
    assert judge(spark, "carrier_email", ok + bad) == [""] * 3 + ["INVALID_EMAIL"] * 5


def test_rule_cost(spark):
    ok = ["0", "10000", "1e3", None, "nan", "NAN", "-0"]
    bad = ["-0.01", "10000.01", "abc", "1d", "inf", "1,250.00", "1e400"]
    assert judge(spark, "cost_usd", ok + bad) == [""] * 7 + ["INVALID_COST"] * 7


def test_rule_delivery_date(spark):
    ok = ["2025-01-01", "2024-1-5", "2024-02-29"]
    future = ["2025-01-02"]
    bad = [None, "2024", "2024-02-30", "0000-01-01", "2024-01-15 10:00", "15/01/2024", "2023-02-29"]
    got = judge(spark, "est_delivery", ok + future + bad)
    assert got == [""] * 3 + ["FUTURE_DELIVERY_DATE"] + ["INVALID_DELIVERY_DATE"] * 7


def test_rule_delay(spark):
    ok = ["0", "2.7", "-0.5", "1e3"]
    negative = ["-1", "-2"]
    bad = [None, "late", "inf", "nan"]
    got = judge(spark, "delay_days", ok + negative + bad)
    assert got == [""] * 4 + ["NEGATIVE_DELAY"] * 2 + ["INVALID_DELAY"] * 4


def test_codes_join_in_rule_order(spark):
    row = ("", "DHL", "x", "bad", "A", "B", "2999-01-01", "-3", "abc")
    df = spark.createDataFrame([row], ", ".join(f"{c} string" for c in FIELDS))
    got = quality.assess_shipments(df, "2025-01-01").first()["rejection_reasons"]
    assert got == "MISSING_SHIPMENT_ID;INVALID_EMAIL;INVALID_COST;FUTURE_DELIVERY_DATE;NEGATIVE_DELAY"


def test_clean_rows_are_typed_and_split_is_whole(spark):
    rows = [tuple(GOOD[c] for c in FIELDS), tuple("2.7" if c == "delay_days" else "nan" if c == "cost_usd" else GOOD[c] for c in FIELDS)]
    rows.append(tuple(None if c == "shipment_id" else GOOD[c] for c in FIELDS))
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in FIELDS))
    judged = quality.assess_shipments(df, "2025-01-01")
    clean = quality.clean_rows(judged).collect()
    assert [(r["delay_days"], r["cost_usd"]) for r in clean] == [(0, 100.5), (2, None)]
    assert quality.rejected_rows(judged).count() + len(clean) == 3


@pytest.mark.parametrize(
    "x,places,want",
    [(2.675, 2, 2.67), (0.125, 2, 0.12), (0.375, 2, 0.38), (0.15, 1, 0.1), (0.25, 1, 0.2), (1234567.005, 2, 1234567.0)],
)
def test_round_half_even_on_binary_value(spark, x, places, want):
    got = spark.range(1).select(round_half_even(F.lit(x), places).alias("r")).first()["r"]
    assert got == want


def test_pct_rounding_scales_first(spark):
    got = spark.range(1).select(round_pct_tenths(F.lit(2 / 3 * 100)).alias("r")).first()["r"]
    assert got == 66.7


def _clean(spark, rows):
    schema = "shipment_id string, carrier string, status string, origin string, destination string, delay_days long, cost_usd double"
    return spark.createDataFrame(rows, schema)


def test_carrier_kpis_sample(spark):
    rows = [
        ("SH1", "DHL", "delivered", "Mumbai", "Delhi", 0, 450.0),
        ("SH2", "DHL", "Delivered", "Mumbai", "Delhi", 0, 400.0),
        ("SH3", "DHL", "in_transit", "Pune", "Chennai", 3, 410.0),
        ("SH4", "FEDEX", "in_transit", "Delhi", "Pune", 5, 88.75),
        ("SH5", None, "delivered", "X", "Y", 1, None),
    ]
    got = [tuple(r) for r in reports.carrier_kpis(_clean(spark, rows)).collect()]
    assert got == [
        ("DHL", 3, 2, 1, 66.7, 1.0, 3, 1260.0, 420.0),
        ("FEDEX", 1, 0, 1, 0.0, 5.0, 5, 88.75, 88.75),
    ]
    overall = reports.overall_kpis(_clean(spark, rows)).first()
    assert tuple(overall) == (5, 1348.75, 40.0, 1.8)


def test_empty_inputs_keep_schema(spark):
    empty = _clean(spark, [])
    assert reports.carrier_kpis(empty).count() == 0
    assert tuple(reports.overall_kpis(empty).first()) == (0, 0.0, 0.0, 0.0)
    assert tuple(reports.input_gate(empty, quality.REQUIRED_REPORT_COLUMNS).first()) == (False, "empty")
    assert tuple(reports.input_gate(empty.drop("cost_usd"), quality.REQUIRED_REPORT_COLUMNS).first()) == (
        False, "missing_column:cost_usd",
    )


def test_route_ties_and_unknown_carrier(spark):
    rows = [
        ("1", "FEDEX", "x", "A", "B", 1, 1.0),
        ("2", "DHL", "x", "A", "B", 2, 2.0),
        ("3", None, "x", "C", "D", 0, None),
        ("4", "DHL", "x", "B", "A", 0, 1.0),
    ]
    routes = {r["route"]: tuple(r) for r in reports.route_stats(_clean(spark, rows)).collect()}
    assert routes["A -> B"][3:] == (2, 1.5, 3.0, "DHL")
    assert routes["C -> D"][3:] == (1, 0.0, 0.0, "Unknown")
    top = [r["route"] for r in reports.top_routes(reports.route_stats(_clean(spark, rows)), 2).collect()]
    assert top == ["A -> B", "B -> A"]
    with pytest.raises(ValueError):
        reports.top_routes(reports.route_stats(_clean(spark, rows)), -1)


def test_create_request_checks(spark):
    schema = "request_seq long, shipment_id string, carrier string, origin string, destination string, cost_usd double"
    rows = [
        (1, "SH1", " dhl ", "Mumbai", "Delhi", 20000.0),
        (2, "S" * 20, "FedEx", "Mu", "De", 1.0),
        (3, "SH", "DHL", "Mumbai", "Delhi", 1.0),
        (4, "S" * 21, "DHL", "M", "Delhi", 0.0),
        (5, "SH5", "UPS", "Mumbai", "Delhi", float("nan")),
        (6, None, None, "Mumbai", "Delhi", None),
        (7, "SH1", "DHL", "Mumbai", "Delhi", 5.0),
        (8, "SH9", "DHL", "Mumbai", "Delhi", 5.0),
    ]
    req = spark.createDataFrame(rows, schema)
    checked = {r["request_seq"]: (r["carrier_folded"], r["reasons"]) for r in registry.validate_create_requests(req).collect()}
    assert checked[1] == ("DHL", "")
    assert checked[2] == ("FEDEX", "")
    assert checked[3][1] == "id_length"
    assert checked[4][1] == "id_length;origin_length;cost"
    assert checked[5][1] == "cost;carrier"
    assert checked[6] == (None, "missing_field")
    reg = spark.createDataFrame([("SH9", "DHL", "pending", "A", "B", 1.0, "2024-01-01T00:00:00")],
                                ", ".join(f"{c} string" if c != "cost_usd" else "cost_usd double" for c in registry.REGISTRY_COLUMNS))
    out = {r["request_seq"]: r["outcome"] for r in registry.batch_outcomes(registry.decide_batch(req, reg)).collect()}
    assert out == {1: "created", 2: "created", 3: "invalid", 4: "invalid", 5: "invalid", 6: "invalid", 7: "conflict", 8: "conflict"}


def test_results_do_not_depend_on_partitioning(spark):
    rows = [
        (f"SH{i}", ["DHL", "FEDEX", None][i % 3], ["delivered", "in_transit"][i % 2],
         f"C{i % 4}", f"C{i % 5}", i % 6, [0.1, 0.2, 0.7, None][i % 4])
        for i in range(400)
    ]
    one = _clean(spark, rows).coalesce(1)
    many = _clean(spark, rows).repartition(7)
    for op in (reports.carrier_kpis, reports.route_stats, reports.overall_kpis, reports.city_throughput):
        assert sorted(op(one).collect()) == sorted(op(many).collect())


def test_cleaning_job_over_no_rows(spark):
    import tempfile

    from cargopulse.plans.shipments import run_cleaning

    empty = spark.createDataFrame([], ", ".join(f"{c} string" for c in FIELDS) + ", src_file string, line_no long")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = run_cleaning(quality.assess_shipments(empty, "2025-01-01"), out)
    assert spark.read.parquet(paths["clean"]).count() == 0
    assert spark.read.parquet(paths["rejected"]).count() == 0
    assert tuple(spark.read.parquet(paths["summary"]).first()) == (0, 0, 0)

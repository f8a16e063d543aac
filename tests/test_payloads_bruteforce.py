"""Envelope and weather jobs against a per-record Python version of their rules.

The Python side walks each JSON document with ``json.loads`` and plain
dictionary lookups, one record at a time, which is the obvious way to state
the rules; the Spark jobs must give the same rows on whole tables.
"""

from __future__ import annotations

import json
import math

import pyarrow.parquet as pq
import pytest

from cargopulse.plans import weather
from tests.conftest import data_dirs

ABSENT = object()
DIRS = data_dirs("sf0.001", "odd")


def _get(doc, path):
    cur = doc
    for key in path.split("."):
        if not isinstance(cur, dict) or key not in cur:
            return ABSENT
        cur = cur[key]
    return cur


def _text(v):
    if v is ABSENT or v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"))


def _num(v):
    if v is ABSENT or v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            x = float(v)
        except ValueError:
            return None
        return x if math.isfinite(x) else None
    return None


def _long(v):
    x = _num(v)
    return None if x is None else int(x)


def _norm(row):
    return tuple((float(f"{x:.9g}") + 0.0) if isinstance(x, float) else x for x in row)


def _rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


FLAT = [
    ("shipment_id", "id", _text), ("reference", "reference", _text),
    ("status_code", "status.code", _text), ("status_updated_at", "status.updated_at", _text),
    ("carrier_name", "carrier.name", _text), ("carrier_code", "carrier.code", _text),
    ("service_type", "carrier.service_type", _text), ("origin_city", "route.origin.city", _text),
    ("origin_state", "route.origin.state", _text), ("destination_city", "route.destination.city", _text),
    ("destination_state", "route.destination.state", _text), ("distance_km", "route.distance_km", _long),
    ("estimated_delivery", "route.estimated_delivery", _text), ("base_charge", "charges.base", _num),
    ("fuel_surcharge", "charges.fuel_surcharge", _num), ("gst_charge", "charges.gst", _num),
    ("total_charge", "charges.total", _num), ("delay_days", "delay_days", _long),
]
DEFAULTS = {"fuel_surcharge": 0.0, "delay_days": 0}


def flatten_py(rows):
    out = []
    for r in rows:
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        ships = doc.get("shipments") if isinstance(doc, dict) else None
        if not isinstance(ships, list):
            continue
        for pos, ship in enumerate(ships):
            values = []
            for name, path, conv in FLAT:
                v = _get(ship, path)
                if v is ABSENT and name in DEFAULTS:
                    values.append(DEFAULTS[name])
                else:
                    values.append(conv(v))
            out.append((r["envelope_id"], pos, *values))
    return sorted((_norm(x) for x in out), key=repr)


def quarantine_py(rows):
    out = []
    for r in rows:
        try:
            doc = json.loads(r["body"])
        except ValueError:
            doc = ABSENT
        if not isinstance(doc, dict):
            reason = "not_json"
        else:
            ships = doc.get("shipments", ABSENT)
            if ships is ABSENT or ships is None:
                reason = "no_shipments"
            elif not isinstance(ships, list):
                reason = "not_a_list"
            elif not ships:
                reason = "empty_shipments"
            else:
                continue
        out.append((r["envelope_id"], reason))
    return sorted(out, key=repr)


def weather_py(body):
    """(failed, ten columns) for one payload."""
    try:
        doc = json.loads(body)
    except ValueError:
        return "payload", [None] * 10
    if not isinstance(doc, dict):
        return "payload", [None] * 10
    parents = ["location", "current", "forecast", "current.condition"]
    days = _get(doc, "forecast.forecastday")
    first = days[0] if isinstance(days, list) and days else ABSENT
    day = _get(first, "day") if isinstance(first, dict) else ABSENT
    day_cond = _get(day, "condition") if isinstance(day, dict) else ABSENT
    for v in [*[_get(doc, p) for p in parents], first, day, day_cond]:
        if v is not ABSENT and not isinstance(v, dict):
            return "payload", [None] * 10

    def dflt(path, conv, default):
        v = _get(doc, path)
        return default if v is ABSENT else conv(v)

    city = dflt("location.name", lambda v: v if isinstance(v, str) else None, "Unknown")
    temp = dflt("current.temp_c", _num, 0.0)
    cond = dflt("current.condition.text", lambda v: v if isinstance(v, str) else None, "Unknown")
    hum = dflt("current.humidity", _num, 0.0)
    wind = dflt("current.wind_kph", _num, 0.0)
    checks = {
        "temp_c": temp is not None and -90 <= temp <= 60,
        "humidity_pct": hum is not None and hum == math.floor(hum) and 0 <= hum <= 100,
        "wind_kph": wind is not None and wind >= 0,
        "city": city is not None,
        "condition": cond is not None,
    }
    failed = ";".join(k for k, ok in checks.items() if not ok) or None
    region = _get(doc, "location.region")
    cols = [
        city if checks["city"] else None,
        region if isinstance(region, str) else None,
        temp if checks["temp_c"] else None,
        cond if checks["condition"] else None,
        int(hum) if checks["humidity_pct"] else None,
        wind if checks["wind_kph"] else None,
        _num(_get(doc, "current.air_quality.pm2_5")),
        _num(_get(day, "maxtemp_c")) if isinstance(day, dict) else None,
        _num(_get(day, "mintemp_c")) if isinstance(day, dict) else None,
        _text(_get(day_cond, "text")) if isinstance(day_cond, dict) else None,
    ]
    return failed, cols


@pytest.mark.parametrize("data_dir", DIRS)
def test_validate_weather_payloads(spark, data_dir):
    df = weather.validate_weather_payloads(spark, data_dir)
    got = {
        r["payload_id"]: _norm((r["failed"], *[r[c] for c in df.columns[5:]])) for r in df.collect()
    }
    want = {}
    for r in _rows(data_dir, "weather_payloads"):
        failed, cols = weather_py(r["body"])
        want[r["payload_id"]] = _norm((failed, *cols))
    assert got == want


@pytest.mark.parametrize("data_dir", DIRS)
def test_dashboard_panel_picks_latest_payload_at_or_before_request(spark, data_dir):
    df = weather.weather_dashboard_panel(spark, data_dir)
    got = {r["request_id"]: (r["payload_id"], r["skip_reason"]) for r in df.collect()}
    payloads = _rows(data_dir, "weather_payloads")
    by_city: dict[str, list] = {}
    for p in payloads:
        by_city.setdefault(p["city"], []).append(p)
    want = {}
    for q in _rows(data_dir, "weather_requests"):
        cands = [p for p in by_city.get(q["city"], []) if p["fetched_at"] <= q["requested_at"]]
        if not cands:
            want[q["request_id"]] = (None, "unknown_city")
            continue
        best = max(cands, key=lambda p: (p["fetched_at"], p["payload_id"]))
        failed, _ = weather_py(best["body"])
        want[q["request_id"]] = (best["payload_id"], None if failed is None else "invalid_payload")
    assert got == want


def event_gaps_py(rows):
    import datetime as dt

    out = []
    for r in rows:
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        ships = doc.get("shipments") if isinstance(doc, dict) else None
        if not isinstance(ships, list):
            continue
        for pos, ship in enumerate(ships):
            events = _get(ship, "events")
            times = []
            if isinstance(events, list):
                for e in events:
                    ts = _get(e, "ts")
                    if isinstance(ts, str):
                        try:
                            times.append(dt.datetime.fromisoformat(ts.replace("Z", "+00:00")))
                        except ValueError:
                            pass
            times.sort()
            gap = None
            if len(times) >= 2:
                gap = max((b - a).total_seconds() for a, b in zip(times, times[1:])) / 3600.0
            out.append((r["envelope_id"], pos, len(times), gap))
    return sorted((_norm(x) for x in out), key=repr)

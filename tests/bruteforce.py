"""Plain-Python statements of the ingest rules, row by row, for checking the
Spark jobs on small inputs."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

ISO = re.compile(r"(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?")


def parse_instant(text, offset_required=True):
    if text is None or not isinstance(text, str):
        return None
    m = ISO.fullmatch(text)
    if not m or (offset_required and not m.group(3)):
        return None
    try:
        local = dt.datetime.fromisoformat(f"{m.group(1)} {m.group(2)}")
    except ValueError:
        return None
    off = m.group(3) or "Z"
    minutes = 0 if off == "Z" else (1 if off[0] == "+" else -1) * (
        int(off[1:3]) * 60 + int(off[4:6]))
    return local - dt.timedelta(minutes=minutes)


def round2(x):
    if x is None:
        return None
    q = Decimal(repr(x * 100.0)).quantize(Decimal("1"), rounding=ROUND_HALF_UP)
    return float(q) / 100.0 + 0.0


def fmt(ts):
    text = ts.strftime("%Y-%m-%dT%H:%M:%S")
    if ts.microsecond:
        text += f".{ts.microsecond:06d}"
    return text + "+00:00"


def _measure(props, name):
    m = props.get(name)
    if not isinstance(m, dict):
        return None
    v = m.get("value")
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def classify(resp):
    """[(feature_index, reason, row_or_None)] for one response dict."""
    if resp["http_status"] != 200:
        return [(None, "http_status", None)]
    try:
        doc = json.loads(resp["body"])
    except ValueError:
        return [(None, "not_json", None)]
    if not isinstance(doc, dict):
        return [(None, "not_json", None)]
    feats = doc.get("features")
    if not isinstance(feats, list):
        return [(None, "no_features", None)]
    out = []
    for i, f in enumerate(feats):
        geom = f.get("geometry") if isinstance(f, dict) else None
        coords = geom.get("coordinates") if isinstance(geom, dict) else None
        props = (f.get("properties") if isinstance(f, dict) else None) or {}
        ts = props.get("timestamp")
        if not isinstance(coords, list):
            out.append((i, "no_geometry", None))
        elif len(coords) != 2:
            out.append((i, "coordinate_count", None))
        elif ts is None or ts == "":
            out.append((i, "no_timestamp", None))
        elif parse_instant(ts) is None:
            out.append((i, "bad_timestamp", None))
        else:
            row = {"station_id": resp["station_id"], "latitude": float(coords[0]),
                   "longitude": float(coords[1]), "text": ts, "instant": parse_instant(ts),
                   "temperature": _measure(props, "temperature"),
                   "wind_speed": _measure(props, "windSpeed"),
                   "humidity": _measure(props, "relativeHumidity")}
            out.append((i, None, row))
    return out


def cursor_instant(text):
    if text is None or text in ("", "null"):
        return None
    parsed = parse_instant(text)
    if parsed is None:
        raise ValueError(text)
    return parsed


def start_for(cursor_text, run_at):
    """('load', start) or ('skip', None)."""
    c = cursor_instant(cursor_text)
    if c is None:
        return "load", run_at - dt.timedelta(days=7)
    if run_at < c:
        return "skip", None
    return "load", c + dt.timedelta(seconds=1)


def ingest_run(responses, cursors, run_start):
    """(appended rows as tuples, new cursor texts) for one run."""
    run_at = parse_instant(run_start)
    rows, newest = [], {}
    for resp in responses:
        action, start = start_for(cursors.get(resp["station_id"]), run_at)
        for _, reason, row in classify(resp):
            if reason is None and action == "load" and row["instant"] >= start:
                rows.append((row["station_id"], row["latitude"], row["longitude"],
                             row["instant"], round2(row["temperature"]),
                             round2(row["wind_speed"]), round2(row["humidity"])))
                sid = row["station_id"]
                newest[sid] = max(newest.get(sid, row["instant"]), row["instant"])
    new_cursors = dict(cursors)
    for sid, n in newest.items():
        c = cursor_instant(cursors.get(sid))
        if c is None or c < n:
            new_cursors[sid] = fmt(n)
    return rows, new_cursors

"""Plain-Python versions of the rules, used as brute-force references in tests."""

import datetime as dt
import json
import math
import re

EVENT_TIME = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$")
LOGGER_TIME = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{4}) +(\d{1,2}):(\d{1,2}):(\d{1,2})$")


def decode_value(value, measures):
    """Decode one message value the way the rules say, with Python's json module."""
    out = {"station": None, "time": None, **{m: None for m in measures}, "timestamp": None, "bad_json": False}
    try:
        obj = json.loads(value.decode("utf-8"))
    except Exception:
        obj = None
    if not isinstance(obj, dict):
        out["bad_json"] = True
        return out
    for k in ("station", "time"):
        if isinstance(obj.get(k), str):
            out[k] = obj[k]
    for m in measures:
        x = obj.get(m)
        if isinstance(x, (int, float)) and not isinstance(x, bool):
            out[m] = float(x)
    t = out["time"]
    if t is not None and EVENT_TIME.match(t):
        try:
            out["timestamp"] = dt.datetime.strptime(t, "%Y-%m-%dT%H:%M:%S")
        except ValueError:
            pass
    return out


def logger_time(text):
    if text is None or not text.isascii():
        return None
    m = LOGGER_TIME.match(text)
    if not m:
        return None
    d, mo, y, h, mi, s = map(int, m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


def cell(text):
    """(status, value) of a logger measure cell, with Python's float as the reference."""
    if text is None or text.strip() in ("", "---", "NA", "None"):
        return "missing", 0.0
    try:
        return "number", float(text)
    except ValueError:
        return "unparsable", 0.0


def same(a, b, tol=0.0):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def rows_equal(got, expected, key, tol=1e-9):
    """Compare two lists of dicts keyed by ``key`` columns, floats within a relative tolerance."""
    g = {tuple(r[k] for k in key): r for r in got}
    e = {tuple(r[k] for k in key): r for r in expected}
    assert len(g) == len(got), "duplicate keys in result"
    assert set(g) == set(e), (sorted(set(g) - set(e), key=str)[:5], sorted(set(e) - set(g), key=str)[:5])
    for k, er in e.items():
        gr = g[k]
        for c, v in er.items():
            assert same(gr[c], v, tol), (k, c, gr[c], v)

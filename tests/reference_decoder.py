"""A plain-Python statement of the payload rules, record by record.

It exists only to check the Spark decoder: it applies the same rules with
the standard ``json`` module to one payload at a time.
"""

from __future__ import annotations

import json
import math
from decimal import Decimal, InvalidOperation

FIELDS = {"metric", "tags", "timestamp", "value", "stats"}
MAX_TS = 253402300799


class Number(str):
    """A number as it is written in the payload."""


def _num_text_ok(s: str) -> bool:
    try:
        float(s.strip())
        return "_" not in s
    except ValueError:
        return False


def _number_ok(x) -> bool:
    if x is None:
        return True
    if isinstance(x, bool):
        return False
    return isinstance(x, (str, float)) and _num_text_ok(str(x))


def _text(x) -> str:
    if isinstance(x, bool):
        return "true" if x else "false"
    return str(x)


def decode(payload: bytes | None):
    """``(reason, metric, tags, timestamp, value)``; reason is None when accepted."""
    if payload is None:
        return ("null_payload", None, None, None, None)
    try:
        text = payload.decode("utf-8")
        doc = json.loads(text, parse_int=Number, parse_float=Number)
    except (UnicodeDecodeError, ValueError):
        return ("malformed", None, None, None, None)
    if doc is None:
        return ("null_payload", None, None, None, None)
    if not isinstance(doc, dict):
        return ("malformed", None, None, None, None)
    if set(doc) - FIELDS:
        return ("unknown_field", None, None, None, None)
    v, t, m, g = doc.get("value"), doc.get("timestamp"), doc.get("metric"), doc.get("tags")
    bad = (not _number_ok(v) or not _number_ok(t) or isinstance(m, (dict, list))
           or (g is not None and (not isinstance(g, dict)
                                  or any(isinstance(x, (dict, list)) for x in g.values()))))
    if bad:
        return ("bad_type", None, None, None, None)
    if t is None:
        ts = 0
    else:
        try:
            ts = int(Decimal(str(t).strip()))
        except (InvalidOperation, ValueError, OverflowError):
            return ("bad_time", None, None, None, None)
    if ts < 0 or ts > MAX_TS:
        return ("bad_time", None, None, None, None)
    value = 0.0 if v is None else float(v)
    metric = None if m is None else _text(m)
    tags = None if g is None else sorted((k, _text(x)) for k, x in g.items() if x is not None)
    return (None, metric, tags, ts, value)


def same_value(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b

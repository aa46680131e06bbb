"""A plain-Python statement of the cleaner's rules, used as a brute-force oracle.

It decides one message at a time with ``json.loads`` and explicit reading
rules, independent of the Spark expressions under test.
"""

from __future__ import annotations

import json
import math
import re

WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
DECIMAL = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
INTEGER = re.compile(r"[+-]?[0-9]+")


class Unreadable(Exception):
    pass


class Overflow(Exception):
    pass


def _float(v):
    if isinstance(v, bool):
        return 1.0 if v else 0.0
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        t = v.strip(WS)
        w = t.lower()
        if w in ("nan", "+nan", "-nan"):
            return math.nan
        if w in ("inf", "+inf", "infinity", "+infinity"):
            return math.inf
        if w in ("-inf", "-infinity"):
            return -math.inf
        if DECIMAL.fullmatch(t):
            return float(t)
    raise Unreadable(v)


def _int(v):
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            raise Unreadable(v)
        if math.isinf(v):
            raise Overflow(v)
        return int(v)
    if isinstance(v, str):
        t = v.strip(WS)
        if INTEGER.fullmatch(t):
            return int(t)
    raise Unreadable(v)


def decide(value):
    """Return ``(reason, fields)`` for one message text."""
    if value is None:
        return "json_parse_error", None
    try:
        obj = json.loads(value)
    except ValueError:
        return "json_parse_error", None
    if not isinstance(obj, dict):
        return "json_parse_error", None
    try:
        x, y, z = (_float(obj[k]) for k in ("x", "y", "z"))
        i = _float(obj["intensity"]) if "intensity" in obj else 0.0
    except (KeyError, Unreadable):
        return "parse_error", None
    try:
        c = _int(obj["classification"]) if "classification" in obj else -1
    except Overflow:
        return "json_parse_error", None
    except Unreadable:
        return "parse_error", None
    fields = (x, y, z, i, c)
    box = -2000 <= x <= 2000 and -2000 <= y <= 2000 and -200 <= z <= 500
    if not box:
        return "coord_out_of_bounds", fields
    if not 0 <= i <= 65535:
        return "intensity_out_of_range", fields
    if c not in range(10):
        return "invalid_class", fields
    return "valid", fields


def tagged(value):
    reason, _ = decide(value)
    result = "clean" if reason == "valid" else "dirty"
    if reason == "json_parse_error":
        return {"_clean_result": result, "_clean_reason": reason}
    obj = json.loads(value)
    obj["_clean_result"] = result
    obj["_clean_reason"] = reason
    return obj

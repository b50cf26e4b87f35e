"""Plain-Python model of the job semantics, used as a brute-force reference in tests.

Row-at-a-time code with the standard ``json``, ``csv`` and ``decimal`` modules:
slow, simple, and independent of the Spark implementation it checks.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction

FIELDS = (
    "trans_date_trans_time", "cc_num", "merchant", "category", "amt", "first",
    "last", "gender", "street", "city", "state", "zip", "lat", "long",
    "city_pop", "job", "dob", "trans_num", "unix_time", "merch_lat",
    "merch_long", "is_fraud",
)
TEXT = {"merchant", "category", "first", "last", "street", "city", "zip", "job", "trans_num"}
COORDS = {"lat", "long", "merch_lat", "merch_long"}
DEC_RE = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
INT_RE = re.compile(r"^[+-]?[0-9]+$")
INF_RE = re.compile(r"^[+-]?(inf|infinity)$", re.I)
ISO_RE = re.compile(r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?$", re.A)
US_RE = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(?::(\d{2}))?$", re.A)
DATE_RE = re.compile(r"^(\d{4})-(\d{2})-(\d{2})$", re.A)
WS = " \t\n\r\f\v"


def decode(value):
    """(parsed, fields dict) of one payload."""
    if value is None:
        return False, {}
    try:
        obj = json.loads(value, parse_int=str, parse_float=str, parse_constant=float.fromhex)
    except ValueError:
        return False, {}
    if not isinstance(obj, dict):
        return False, {}
    out = {}
    for name in FIELDS:
        v = obj.get(name)
        out[name] = None if v is None else (v if isinstance(v, str) else json.dumps(v, separators=(",", ":")))
    return True, out


def lenient(s, via_double=False):
    if s is None:
        return None, False
    t = s.strip(WS)
    if INF_RE.match(t):
        return None, True
    if not DEC_RE.match(t):
        return None, False
    if via_double:
        d = float(t)
        if math.isinf(d):
            return None, True
        v = int(d)
    else:
        with localcontext() as ctx:
            ctx.prec = 2000
            v = int(Decimal(t))
    if not -(2 ** 63) <= v < 2 ** 63:
        return None, True
    return v, False


def _timestamp(s):
    m = ISO_RE.match(s)
    if m:
        y, mo, d, h, mi, se, frac = m.groups()
        try:
            return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(se), int((frac or "0").ljust(6, "0")))
        except ValueError:
            return None
    m = US_RE.match(s)
    if m:
        mo, d, y, h, mi, se = m.groups()
        try:
            return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(se or 0))
        except ValueError:
            return None
    return None


def coerce(f, profile="A", via_double=False):
    """(typed dict, sorted refused names) under profile A or B."""
    out, bad = {}, []
    for name in FIELDS:
        s = f.get(name)
        val, refused = None, False
        if name in TEXT:
            val = s
        elif name in ("cc_num", "unix_time"):
            val, refused = lenient(s, via_double)
        elif s is None:
            refused = name == "trans_date_trans_time" and profile == "B"
        elif name == "trans_date_trans_time":
            val = _timestamp(s)
            refused = val is None
        elif name == "dob":
            m = DATE_RE.match(s)
            try:
                val = dt.date(*map(int, m.groups())) if m else None
            except ValueError:
                val = None
            refused = val is None
        elif name == "amt":
            t = s.strip(WS)
            if DEC_RE.match(t):
                with localcontext() as ctx:
                    ctx.prec = 2000
                    q = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
                limit = 10 ** 8 if profile == "A" else 10 ** 10
                val = q if abs(q) < limit else None
            refused = val is None
        elif name in COORDS:
            t = s.strip(WS)
            if DEC_RE.match(t):
                if profile == "A":
                    with localcontext() as ctx:
                        ctx.prec = 2000
                        q = Decimal(t).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
                    val = float(q) if abs(q) < 1000 else None
                else:
                    d = float(t)
                    val = d if math.isfinite(d) else None
            refused = val is None
        elif name in ("city_pop", "is_fraud"):
            t = s.strip(WS)
            bits = 31 if name == "city_pop" else 15
            if INT_RE.match(t) and -(2 ** bits) <= int(t) < 2 ** bits:
                val = int(t)
            refused = val is None
        elif name in ("gender", "state"):
            if profile == "B":
                val = s
            else:
                width = 1 if name == "gender" else 2
                r = s.rstrip(" ")
                val = r.ljust(width) if len(r) <= width else None
                refused = val is None
        if refused:
            val = None
            bad.append(name)
        out[name] = val
    return out, sorted(bad)


def csv_records(lines):
    """{file_name: (header, [(record_no, cells)])} from (file_name, line_no, line) rows."""
    by_file = {}
    for fn, no, line in lines:
        by_file.setdefault(fn, []).append((no, line))
    out = {}
    for fn, rows in by_file.items():
        text = "\n".join(line for _, line in sorted(rows))
        parsed = list(csv.reader(io.StringIO(text, newline="")))
        header = parsed[0] if parsed else []
        recs = [(i, cells) for i, cells in enumerate(parsed[1:], start=2) if cells != []]
        out[fn] = (header, recs)
    return out


def csv_fields(header, cells):
    pos = {name: i for i, name in enumerate(header)}
    return {name: (cells[pos[name]] if name in pos and pos[name] < len(cells) else None) for name in FIELDS}


def first_valid(rows, stored_keys=frozenset()):
    """Classify (key, order, row) tuples already sorted: status per row."""
    seen = {}
    out = []
    for key, pos, row in rows:
        if key is None:
            out.append(("stored", row, None))
            continue
        first = seen.setdefault(key, pos)
        earlier = first if first != pos else None
        if key in stored_keys:
            out.append(("already_stored", row, earlier))
        elif first == pos:
            out.append(("stored", row, None))
        else:
            out.append(("repeated_in_load", row, earlier))
    return out


def half_up(n: Fraction, places: int) -> Decimal:
    q = Fraction(10) ** places
    scaled = abs(n) * q
    whole = int(scaled + Fraction(1, 2))
    v = Decimal(whole if n >= 0 else -whole) / (Decimal(10) ** places)
    return v.quantize(Decimal(1).scaleb(-places))

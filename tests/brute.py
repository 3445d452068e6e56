"""Plain-Python statement of the feed rules, used as an independent check in tests.

It reads small tables with pyarrow and applies the rules record by record with the
standard ``json`` and ``datetime`` modules.  It shares no code with the library.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

FIELDS = ["order_id", "customer_id", "status", "amount", "ordered_at"]
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
NUMERIC = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$")
STAMP = re.compile(
    r"^(\d{4})-(\d{2})-(\d{2})(?:[Tt ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?"
    r"(Z|z|[+-]\d{2}:\d{2})?)?$"
)


def load(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def resolve(attempts: list[dict]) -> dict:
    """(feed, day, page) -> dict(attempts, failed, ok, fetched_at, body)."""
    seen = set()
    pages: dict = {}
    for a in attempts:
        ident = (a["feed_id"], a["day"], a["page"], a["fetched_at"], a["http_status"], a["body"])
        if ident in seen:
            continue
        seen.add(ident)
        key = (a["feed_id"], a["day"], a["page"])
        p = pages.setdefault(key, {"attempts": 0, "failed": 0, "best": None})
        p["attempts"] += 1
        if a["http_status"] == 200:
            cand = (a["fetched_at"], a["body"] or "")
            if p["best"] is None or cand > p["best"]:
                p["best"] = cand
        else:
            p["failed"] += 1
    return pages


def truthy(v) -> bool:
    if isinstance(v, float) and math.isnan(v):
        return True
    return bool(v)


def parse_object(body):
    if body is None:
        return None
    try:
        obj = json.loads(body, parse_float=Decimal)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def walk(pages: dict):
    """feed day -> (status, stop_page, [(page, elements)])."""
    by_day = defaultdict(dict)
    for (f, d, p), v in pages.items():
        by_day[(f, d)][p] = v
    out = {}
    for day_key, ps in by_day.items():
        page, emitted, status, stop = 1, [], None, None
        while True:
            if page not in ps:
                status = "missing_page"
                break
            info = ps[page]
            if info["best"] is None:
                status = "gave_up"
                break
            obj = parse_object(info["best"][1])
            if obj is None:
                status = "not_json"
                break
            data = obj.get("data")
            if not isinstance(data, list) or not data:
                status, stop = "complete", page
                break
            emitted.append((page, data, info["best"][0]))
            if not truthy(obj.get("has_more")):
                status, stop = "complete", page
                break
            page += 1
        out[day_key] = (status, stop, emitted if status == "complete" else [], len(ps))
    return out


def _whole_int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        d = Decimal(v)
    elif isinstance(v, Decimal):
        d = v
    elif isinstance(v, float):
        d = Decimal(repr(v))
    elif isinstance(v, str) and NUMERIC.match(v.strip()):
        d = Decimal(v.strip())
    else:
        return None
    if not d.is_finite() or d != d.to_integral_value():
        return None
    i = int(d)
    return i if -(2**63) <= i < 2**63 else None


def _number(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, Decimal)):
        return Decimal(v)
    if isinstance(v, float):
        return Decimal(repr(v)) if math.isfinite(v) else None
    if isinstance(v, str) and NUMERIC.match(v.strip()):
        return Decimal(v.strip())
    return None


def _stamp(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float, Decimal)):
        n = Decimal(v)
        if not n.is_finite() or abs(n) >= Decimal(10) ** 15:
            return None
        micros = n * 1000 if n > Decimal("2e10") else n * 1000000
        micros = int(micros.quantize(Decimal(1), rounding=ROUND_HALF_UP))
        return EPOCH + timedelta(microseconds=micros)
    if not isinstance(v, str):
        return None
    m = STAMP.match(v)
    if not m:
        return None
    y, mo, d, hh, mi, ss, frac, zone = m.groups()
    try:
        day = date(int(y), int(mo), int(d))
    except ValueError:
        return None
    hh, mi, ss = int(hh or 0), int(mi or 0), int(ss or 0)
    if hh > 23 or mi > 59 or ss > 59:
        return None
    micros = int((frac or "")[:6].ljust(6, "0")) if frac else 0
    offset = 0
    if zone and zone not in ("Z", "z"):
        oh, om = int(zone[1:3]), int(zone[4:6])
        if oh > 23 or om > 59:
            return None
        offset = (oh * 3600 + om * 60) * (-1 if zone[0] == "-" else 1)
    base = datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
    return base + timedelta(seconds=hh * 3600 + mi * 60 + ss - offset, microseconds=micros)


def type_record(rec):
    """(values dict, errors list) for one raw record."""
    if not isinstance(rec, dict):
        return None, ["record:invalid"]
    vals, errs = {}, []
    for f in FIELDS:
        v = rec.get(f, None)
        if v is None:
            errs.append(f + ":missing")
            vals[f] = None
            continue
        if f in ("order_id", "customer_id"):
            x = _whole_int(v)
        elif f == "status":
            x = v if isinstance(v, str) else None
        elif f == "amount":
            n = _number(v)
            if n is not None and n < 0:
                errs.append("amount:negative")
                vals[f] = None
                continue
            x = None
            if n is not None:
                try:
                    x = n.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
                except InvalidOperation:
                    x = None
                if x is not None and abs(x) >= Decimal(10) ** 16:
                    x = None
        else:
            x = _stamp(v)
        if x is None:
            errs.append(f + ":invalid")
        vals[f] = x
    return vals, errs


def records(attempts: list[dict]):
    """All emitted records: dicts with key, values and errors."""
    out = []
    for (f, d), (status, stop, emitted, _n) in walk(resolve(attempts)).items():
        for page, data, fetched_at in emitted:
            for pos, rec in enumerate(data):
                vals, errs = type_record(rec)
                out.append(
                    {"feed_id": f, "day": d, "page": page, "pos": pos, "rec": rec,
                     "values": vals, "errors": errs, "fetched_at": fetched_at}
                )
    return out

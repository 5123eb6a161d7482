"""Plain-Python versions of the feed rules, used to check the Spark jobs
row by row on small tables."""

import json
import math
import re
from datetime import datetime, timedelta, timezone

FIELDS = ["traffic_report_id", "published_date", "issue_reported", "latitude", "longitude", "address",
          "traffic_report_status", "traffic_report_status_date_time"]
KNOWN = FIELDS + ["location"]


def parse_body(body):
    """'blank', 'malformed' or a list of record dicts."""
    if body.strip() == "":
        return "blank"
    try:
        v = json.loads(body, parse_float=str, parse_int=str)
    except ValueError:
        return "malformed"
    if isinstance(v, dict):
        return [v]
    if isinstance(v, list) and all(isinstance(e, dict) for e in v):
        return v
    return "malformed"


def text(v):
    if v is None:
        return None
    if isinstance(v, (dict, list)):
        return v
    return v if isinstance(v, str) else str(v)


_TIME = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(T(\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?$")


def parse_time(s):
    if not isinstance(s, str):
        return None
    m = _TIME.match(s)
    if not m:
        return None
    try:
        y, mo, d = int(m.group(1)), int(m.group(2)), int(m.group(3))
        if m.group(4) is None:
            return datetime(y, mo, d, tzinfo=timezone.utc)
        frac = m.group(8) or ""
        us = int((frac[1:] + "000000")[:6]) if frac else 0
        t = datetime(y, mo, d, int(m.group(5)), int(m.group(6)), int(m.group(7)), us, tzinfo=timezone.utc)
    except ValueError:
        return None
    z = m.group(9)
    if z and z != "Z":
        sign = 1 if z[0] == "+" else -1
        t = t - sign * timedelta(hours=int(z[1:3]), minutes=int(z[4:6]))
    return t


_NUM = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")


def parse_coord(s):
    """(value as python float rounded to float32, defaulted)"""
    import numpy as np

    if s is None:
        return 0.0, True
    t = s.strip()
    if _NUM.match(t) or t in ("NaN", "Infinity", "+Infinity", "-Infinity"):
        return float(np.float32(float(t))), False
    return 0.0, True


def title(s):
    if s is None:
        return None
    low = s.lower()
    out = []
    prev_space = True
    for ch in low:
        out.append(ch.upper() if prev_space else ch)
        prev_space = ch == " "
    return "".join(out)


def refine_record(r):
    pub = parse_time(r.get("published_date"))
    lat, _ = parse_coord(text(r.get("latitude")))
    lon, _ = parse_coord(text(r.get("longitude")))
    st = title(text(r.get("traffic_report_status")))
    return {
        "traffic_report_id": text(r.get("traffic_report_id")),
        "published_date": pub,
        "issue_reported": title(text(r.get("issue_reported"))),
        "latitude": lat,
        "longitude": lon,
        "address": title(text(r.get("address"))),
        "traffic_report_status": "Undefine" if st is None else st,
        "traffic_report_status_date_time": parse_time(r.get("traffic_report_status_date_time")),
        "year": pub.year if pub else None,
        "month": f"{pub.month}.{pub.strftime('%B')}" if pub else None,
    }


def canonical_issue(s):
    if s is None:
        return None
    k = " ".join(s.split()).upper()
    return k or None


def canonical_address(s):
    if s is None:
        return None
    k = " ".join(s.split(" -- ")[0].split()).upper()
    return k or None


def same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def snapshot(lines):
    """Rows of every file at its latest landing; lines are dicts."""
    latest = {}
    for l in lines:
        latest[l["file_path"]] = max(latest.get(l["file_path"], l["landed_at"]), l["landed_at"])
    return [l for l in lines if l["landed_at"] == latest[l["file_path"]]]


def records(lines):
    out = []
    for l in lines:
        p = parse_body(l["body"])
        if p in ("blank", "malformed"):
            continue
        for i, r in enumerate(p, 1):
            out.append(dict(l, element_no=i, rec=r))
    return out

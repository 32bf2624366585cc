"""A plain-Python ingest of report lines, written from the layout rules, to check the Spark ingest."""

from __future__ import annotations

import csv
import datetime as dt
import re

from snapcast.schema import LAYOUTS, REPORT_FIELDS

_INT = re.compile(r"^\s*[+-]?\d+\s*$")
_DBL = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?\s*$")
_MDY = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d+) (\d{1,2}):(\d{2})$")
_ISO_T = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})$")
_ISO_S = re.compile(r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$")
_NAME_DATE = re.compile(r"^(\d{2})-(\d{2})-(\d{4})$")


def parse_int(s):
    if s is None or not _INT.match(s):
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


def parse_double(s):
    if s is None:
        return None
    if s.strip() in ("NaN",):
        return float("nan")
    return float(s.strip().rstrip("dDfF")) if _DBL.match(s) else None


def parse_time(s):
    if s is None:
        return None
    for rx, kind in ((_MDY, "mdy"), (_ISO_T, "iso"), (_ISO_S, "iso")):
        m = rx.match(s)
        if not m:
            continue
        try:
            if kind == "mdy":
                mo, d, y, h, mi = (int(x) for x in m.groups())
                ytext = m.group(3)
                if len(ytext) == 2:
                    y = 2000 + y
                elif len(ytext) < 4:
                    return None
                return dt.datetime(y, mo, d, h, mi)
            y, mo, d, h, mi, sec = (int(x) for x in m.groups())
            return dt.datetime(y, mo, d, h, mi, sec)
        except ValueError:
            return None
    return None


def name_date(name: str):
    m = _NAME_DATE.match(name[:10]) if len(name) >= 10 else None
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
    except ValueError:
        return None


def _strip_cr(s: str) -> str:
    return s[:-1] if s.endswith("\r") else s


def ingest(lines):
    """lines: iterable of (path, line_no, line, arrived). Returns ingested tuples in table order."""
    versions = {}
    for path, line_no, line, arrived in lines:
        versions.setdefault(path, {}).setdefault(arrived, []).append((line_no, line))
    headers = {lay.header: lay for lay in LAYOUTS}
    out = []
    for path, by_arrived in versions.items():
        latest = by_arrived[max(by_arrived)]
        name = path.rsplit("/", 1)[-1]
        if not name.lower().endswith(".csv"):
            continue
        first = [l for n, l in latest if n == 1]
        if not first:
            continue
        header = first[0]
        if header.startswith("\ufeff"):
            header = header[1:]
        layout = headers.get(_strip_cr(header))
        if layout is None:
            continue
        for n, line in latest:
            if n <= 1:
                continue
            fields = next(csv.reader([_strip_cr(line)])) if _strip_cr(line) else []
            values = {}
            for i, col in enumerate(layout.columns):
                text = fields[i] if i < len(fields) and fields[i] != "" else None
                values[col] = text
            row = []
            for col, sql_type in REPORT_FIELDS:
                text = values.get(col)
                if sql_type == "int":
                    row.append(parse_int(text))
                elif sql_type == "double":
                    row.append(parse_double(text))
                elif sql_type == "timestamp":
                    row.append(parse_time(text))
                else:
                    row.append(text)
            row += [layout.number, name_date(name)]
            out.append(tuple(row))
    return out

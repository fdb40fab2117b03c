"""Plain-Python brute-force versions of some jobs, used to check the Spark jobs."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re

from loanscope.schema import LOAN_COLUMNS, LOAN_COLUMN_NAMES

_INT = re.compile(r"^[+-]?[0-9]+$")
_DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
_DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def split_line(line: str) -> list[str | None]:
    line = line[:-1] if line.endswith("\r") else line
    if line == "":
        return [None]
    fields = next(csv.reader(io.StringIO(line), quotechar='"', doublequote=True, strict=False))
    return [f if f != "" else None for f in fields]


def parse_date(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not _DATE.match(t):
        return None
    try:
        return dt.date(int(t[:4]), int(t[5:7]), int(t[8:10]))
    except ValueError:
        return None


def typed(text, kind):
    if text is None:
        return None
    if kind in ("int", "bigint"):
        if not _INT.match(text):
            return None
        v = int(text)
        lim = 2 ** 31 if kind == "int" else 2 ** 63
        return v if -lim <= v < lim else None
    if kind == "double":
        return float(text) if _DEC.match(text) else None
    if kind == "date":
        return parse_date(text)
    return text


KINDS = {}
for name, dtype in LOAN_COLUMNS:
    s = dtype.simpleString()
    KINDS[name] = "date" if name in ("birthday", "job_start_date", "loan_date") else s


def load_lines(rows, by_name=False):
    """rows: (file_name, line_no, line) tuples. Returns dicts like the readers."""
    files = {}
    for f, n, line in rows:
        files.setdefault(f, []).append((n, line))
    out = []
    for f, lines in files.items():
        lines.sort()
        header = None
        for n, line in lines:
            text = line[:-1] if line.endswith("\r") else line
            if n == 1:
                header = split_line(text)
                continue
            if text.strip(" ") == "":
                continue
            vals = split_line(text)
            rec = {"file_name": f, "line_no": n}
            for i, name in enumerate(LOAN_COLUMN_NAMES):
                if by_name:
                    pos = header.index(name) if header and name in header else -1
                    raw = vals[pos] if 0 <= pos < len(vals) else None
                else:
                    raw = vals[i] if i < len(vals) else None
                rec[name] = typed(raw, KINDS[name])
            out.append(rec)
    return out


def rejects(rows):
    out = []
    for f, n, line in rows:
        text = line[:-1] if line.endswith("\r") else line
        vals = split_line(text)
        if n == 1:
            if vals != LOAN_COLUMN_NAMES:
                out.append((f, n, "header_order", text))
        elif text.strip(" ") != "" and len(vals) != len(LOAN_COLUMN_NAMES):
            out.append((f, n, "field_count", text))
    return out

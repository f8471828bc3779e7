"""Brute-force reference computations in plain Python, for comparing with the Spark jobs.

Everything here runs row by row over small tables on the driver; it exists
only so that tests can check the distributed plans against an independent,
obviously-correct implementation.
"""

from __future__ import annotations

import datetime as dt
import math
import re
from decimal import Decimal

CASH_TYPE = "cash"


def tender_class(name, rules):
    """(type_id, interval) for a tender name; rules as (id, type_id, pattern, interval) rows."""
    type_id, interval, matched = None, None, False
    for rid, t, p, i in sorted(rules, key=lambda r: r[0]):
        if name is not None and re.match(p, name):
            type_id = t
            if i is not None:
                interval = i
    return type_id, interval


def entry_class(name, value, rules):
    """type_id of the winning entry rule; rules as (id, type_id, pattern, value_pattern) rows."""
    def key(r):
        has = r[2] is not None and r[2] != ""
        return (has, r[2] is not None, (r[2] or "").encode(), r[0])

    for rid, t, p, vp in sorted(rules, key=key, reverse=True):
        ok_name = (not p) or (name is not None and re.match(p, name))
        ok_value = value is not None and re.match(vp, str(value))
        if ok_name and ok_value:
            return t, (not p)
    return None, True


def roll(day, holidays):
    while day.weekday() >= 5 or day in holidays:
        day += dt.timedelta(days=1)
    return day


def latest_rate(type_id, rates):
    best = None
    for rid, t, r, st in rates:
        if t == type_id and (best is None or (st, rid) > (best[0], best[1])):
            best = (st, rid, r)
    return 0.0 if best is None else best[2]


def as_of_rate(type_id, at, rates):
    best = None
    for rid, t, r, st in rates:
        if t == type_id and st <= at and (best is None or (st, rid) > (best[0], best[1])):
            best = (st, rid, r)
    return 0.0 if best is None else best[2]


def net(value, rate, exact=False):
    if exact:
        return int(Decimal(value) * (1 - Decimal(repr(rate))))
    return math.trunc(((value / 100.0) * (1 - rate)) * 100)


def settle(tenders, shifts, rules, rates, holidays, mode="latest", exact=False):
    """tenders (id, report_id, name, value); shifts {id: (shift, start_time)}. Returns dict id -> row."""
    out = {}
    for tid, rid, name, value in tenders:
        if rid not in shifts:
            continue
        shift, start = shifts[rid]
        type_id, interval = tender_class(name, rules)
        sale = start.date()
        pay = None
        if interval is not None:
            due = sale + dt.timedelta(days=interval + (1 if type_id == CASH_TYPE and shift > 0 else 0))
            pay = roll(due, holidays)
        rate = latest_rate(type_id, rates) if mode == "latest" else as_of_rate(type_id, start, rates)
        pv = None if type_id is None else net(value, rate, exact)
        out[tid] = dict(id=tid, report_id=rid, name=name, value=value, type_id=type_id,
                        payment_date=pay, payment_value=pv, rate=rate)
    return out


def reconcile(settled, entries, days, types, start=None, end=None):
    """entries (id, statement_id, name, value, type_id); days {id: date}. Returns {(date, type): (exp, rec)}."""
    pay_dates = [r["payment_date"] for r in settled.values() if r["payment_date"] is not None]
    all_dates = pay_dates + [d for d in days.values() if d is not None]
    lo = start or min(all_dates)
    hi = end or max(all_dates)
    cells = {}
    d = lo
    while d <= hi:
        for t in types:
            cells[(d, t)] = [0, 0]
        d += dt.timedelta(days=1)
    for r in settled.values():
        k = (r["payment_date"], r["type_id"])
        if k in cells and r["payment_value"] is not None:
            cells[k][0] += r["payment_value"]
    for eid, sid, name, value, type_id in entries:
        k = (days.get(sid), type_id)
        if k in cells:
            cells[k][1] += value
    return {k: tuple(v) for k, v in cells.items()}


def format_cents(cents, currency="R$", thousands=".", decimals=","):
    sign = "-" if cents < 0 else ""
    whole, frac = divmod(abs(cents), 100)
    return f"{currency} {sign}{whole:,}".replace(",", thousands) + f"{decimals}{frac:02d}"


def decode(content: bytes):
    """(encoding, text) of a raw file: BOM, else valid UTF-8, else Latin-1; CRLF and CR become LF."""
    if content.startswith(b"\xef\xbb\xbf"):
        enc, text = "utf-8-bom", content[3:].decode("utf-8")
    else:
        try:
            enc, text = "utf-8", content.decode("utf-8")
        except UnicodeDecodeError:
            enc, text = "latin-1", content.decode("latin-1")
    return enc, text.replace("\r\n", "\n").replace("\r", "\n")


def cents(text):
    if text is None:
        return None
    digits = text.replace(".", "").replace(",", "")
    if not re.fullmatch(r"[+-]?[0-9]+", digits):
        return None
    v = int(digits)
    return v if -(2**63) <= v < 2**63 else None


def local_ts(text):
    try:
        return dt.datetime.strptime(text, "%d/%m/%Y %H:%M:%S")
    except (ValueError, TypeError):
        return None


def parse_report(content: bytes, cash="RECEBIMENTO DINHEIRO"):
    """(reason, rows) for one report file; rows are (line_no, shift, employee, start, end, name, value)."""
    _, text = decode(content)
    pieces = text.split("\n")
    body = pieces[5:len(pieces) - 3] if len(pieces) > 8 else []
    lines = []
    for piece in body:
        raw = piece.split(";")
        lines.append((len(raw), raw[:-5] if len(raw) > 5 else []))
    headers = [i for i, (_, f) in enumerate(lines) if f and f[0].strip()]
    problem = None
    sections = []
    for k, h in enumerate(headers):
        end = (headers[k + 1] - 1) if k + 1 < len(headers) else len(lines) - 1
        f = lines[h][1]
        start = f[3].split(" ", 1) if len(f) > 4 else []
        stop = f[4].split(" ", 1) if len(f) > 4 else []
        sections.append(dict(h=h, end=end, employee=f[0] if f else None,
                             date=start[0] if start else None, start=start[1] if len(start) > 1 else None,
                             stop=stop[1] if len(stop) > 1 else None))
    for i, (n, f) in enumerate(lines):
        sec = None
        for s in sections:
            if s["h"] <= i <= s["end"]:
                sec = s
        msg = None
        if n <= 5:
            msg = "fields"
        elif sec is None:
            msg = "before header"
        elif i == sec["h"]:
            if len(f) <= 4 or sec["start"] is None or sec["stop"] is None:
                msg = "missing"
            elif local_ts(f"{sec['date']} {sec['start']}") is None or local_ts(f"{sec['date']} {sec['stop']}") is None:
                msg = "date"
            elif sec["end"] - sec["h"] + 1 < 4:
                msg = "no detail"
        elif sec["h"] + 2 <= i < sec["end"]:
            name = f[1] if len(f) > 1 else None
            idx = 5 if name == cash else 4
            amount = f[idx] if len(f) > idx else None
            if name is None or amount is None:
                msg = "missing"
            elif cents(amount) is None:
                msg = "amount"
        if msg and problem is None:
            problem = f"line {i}: {msg}"
    if problem:
        return problem, []
    order = sorted(range(len(sections)), key=lambda k: (sections[k]["start"], k))
    shift_of = {k: order.index(k) for k in range(len(sections))}
    rows = []
    for k, s in enumerate(sections):
        for i in range(s["h"] + 2, s["end"]):
            f = lines[i][1]
            name = f[1]
            amount = f[5] if name == cash else f[4]
            rows.append((i, shift_of[k], s["employee"], local_ts(f"{s['date']} {s['start']}"),
                         local_ts(f"{s['date']} {s['stop']}"), name, cents(amount)))
    return None, rows


def local_day(text):
    try:
        return dt.datetime.strptime(text, "%d/%m/%Y").date()
    except (ValueError, TypeError):
        return None


def parse_statement(content: bytes):
    """(reason, rows) for one bank file; rows are (line_no, date, name, value)."""
    _, text = decode(content)
    pieces = text.split("\n")
    if len(pieces[0].split(";")) != 3:
        return "header", []
    data = [p for p in pieces[1:] if p != ""]
    rows, problem = [], None
    for i, line in enumerate(data):
        f = line.split(";")
        if len(f) != 3:
            problem = problem or f"line {i}: fields"
            continue
        d, v = local_day(f[0]), cents(f[2])
        if d is None or v is None:
            problem = problem or f"line {i}: parse"
            continue
        rows.append((i, d, f[1], v))
    return (problem, []) if problem else (None, rows)

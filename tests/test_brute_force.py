"""The typed projection, admission and last-row-wins checked against a plain
Python version of the same rules, run row by row over the smallest tables."""

from __future__ import annotations

import os
import re
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from shelfwise.plans import ingest
from shelfwise.schema import FALSE_WORDS, MEASURE_COLUMNS, MISSING_MARKERS, TEXT_COLUMNS, TRUE_WORDS


def norm_header(h):
    if h is None:
        return ""
    return " ".join(h.replace("\u00a0", " ").replace("\u202f", " ").split())


def text(kind, value):
    if kind in (None, "blank") or value is None or value == "" or value in MISSING_MARKERS:
        return None
    return value


def flag(kind, value):
    if kind == "bool":
        return value == "True"
    if kind in (None, "blank") or value is None:
        return None
    s = value.strip()
    return True if s in TRUE_WORDS else False if s in FALSE_WORDS else None


NUM = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def number(kind, value):
    if kind == "bool":
        return Decimal(1 if value == "True" else 0)
    if kind not in ("text", "number") or value is None:
        return None
    s = value if kind == "number" else value.strip().replace(" ", "").replace("\u00a0", "").replace("\u202f", "").replace(",", ".")
    if not NUM.fullmatch(s):
        return None
    try:
        d = Decimal(s).quantize(Decimal("1e-10"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal(10) ** 18 else None


def stamp(kind, value):
    if value is None or kind in (None, "blank", "bool"):
        return None
    if kind == "date":
        return datetime.fromisoformat(value)
    if kind == "number":
        n = Decimal(value)
        if n < 0 or n > 2958465:
            return None
        secs = int(((n - 25569) * 86400).quantize(Decimal(1), rounding=ROUND_HALF_UP))
        return datetime(1970, 1, 1) + timedelta(seconds=secs)
    s = value.strip()
    m = re.match(r"^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2}))?)?$", s)
    if m:
        y, mo, d, hh, mm, ss = m.groups()
        try:
            return datetime(int(y), int(mo), int(d), int(hh or 0), int(mm or 0), int(ss or 0))
        except ValueError:
            return None
    t = s.replace("-", ".").replace("/", ".")
    for order in ("dmY", "dmy", "mdY", "mdy", "Ymd"):
        pat = {"d": r"(\d{1,2})", "m": r"(\d{1,2})", "Y": r"(\d{4})", "y": r"(\d{2})"}
        rx = r"\.".join(pat[c] for c in order) + r"(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?"
        m = re.fullmatch(rx, t)
        if not m:
            continue
        parts = dict(zip(order, m.groups()[:3]))
        year = int(parts["Y"]) if "Y" in parts else 2000 + int(parts["y"])
        hh, mm, ss = m.groups()[3:]
        try:
            return datetime(year, int(parts["m"]), int(parts["d"]), int(hh or 0), int(mm or 0), int(ss or 0))
        except ValueError:
            continue
    return None


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    d = os.path.join(data_root, request.param)
    read = lambda n: pq.read_table(os.path.join(d, f"{n}.parquet")).to_pylist()
    return d, read("report_uploads"), read("report_rows"), read("column_contract")


def brute(uploads, rows, contract):
    h2n = {c["header"]: c["column_name"] for c in contract}
    required = sorted(h2n.values())
    by_upload = {}
    for r in rows:
        by_upload.setdefault(r["upload_id"], {})[r["row_num"]] = r["cells"]
    status, layout = {}, {}
    for u in uploads:
        sheet = by_upload.get(u["upload_id"], {})
        hdr = sheet.get(1)
        names = None
        if hdr is not None:
            normed = [norm_header(c["value"] if c["kind"] != "blank" else None) for c in hdr]
            has_period = "Period" in normed
            names = []
            for i, (c, n) in enumerate(zip(hdr, normed)):
                raw = c["value"] if c["kind"] != "blank" else None
                if n in h2n:
                    names.append(h2n[n])
                elif n == "Период" and not has_period:
                    names.append("period")
                elif raw is None or raw == "":
                    names.append(f"Unnamed: {i}")
                else:
                    names.append(n)
            layout[u["upload_id"]] = names
        if not u["file_name"].lower().endswith(".xlsx"):
            s = "wrong_extension"
        elif u["read_error"] is not None or not sheet:
            s = "unreadable"
        elif len(sheet) == 1:
            s = "empty"
        elif not {"Period", "Период"} & set(normed):
            s = "no_period_column"
        elif any(normed.count(h) > 1 for h in list(h2n) + ["Период"]):
            s = "duplicate_columns"
        elif [c for c in required if c not in names]:
            s = "missing_columns"
        else:
            s = "loaded"
        status[u["upload_id"]] = s
    typed = {}
    for uid, sheet in by_upload.items():
        if status.get(uid) != "loaded":
            continue
        pos = {}
        for i, n in enumerate(layout[uid]):
            pos.setdefault(n, i)
        for rn, cells in sheet.items():
            if rn == 1:
                continue
            cell = lambda c: (cells[pos[c]]["kind"], cells[pos[c]]["value"]) if c in pos and pos[c] < len(cells) else ("blank", None)
            period = stamp(*cell("period"))
            code = text(*cell("item_code"))
            if period is None or not code:
                continue
            rec = {"period": period, "nonliq": flag(*cell("nonliq"))}
            rec.update({c: text(*cell(c)) for c in TEXT_COLUMNS})
            rec.update({c: number(*cell(c)) for c in MEASURE_COLUMNS})
            typed[(uid, rn)] = rec
    return status, typed


def test_admission_and_typed_rows_match(spark, tables):
    d, uploads, rows, contract = tables
    status, typed = brute(uploads, rows, contract)
    got_status = {r.upload_id: r.status for r in ingest.file_admission(spark, d).collect()}
    assert got_status == status
    got = {(r.upload_id, r.row_num): r.asDict() for r in ingest.typed_projection(spark, d).collect()}
    assert set(got) == set(typed)
    for k, want in typed.items():
        row = got[k]
        for c, v in want.items():
            assert row[c] == v, (k, c, row[c], v)


def test_last_row_wins_matches(spark, tables):
    d, uploads, rows, contract = tables
    status, typed = brute(uploads, rows, contract)
    arrival = {u["upload_id"]: (u["received_ts"].replace(tzinfo=None), u["landing_path"]) for u in uploads}
    best = {}
    for (uid, rn), rec in typed.items():
        key = (rec["period"], rec["item_code"])
        order = (*arrival[uid], rn)
        if key not in best or order > best[key][0]:
            best[key] = (order, uid, rn)
    want = {k: (v[1], v[2]) for k, v in best.items()}
    got = {(r.period, r.item_code): (r.upload_id, r.row_num) for r in ingest.last_row_wins(spark, d).collect()}
    assert got == want

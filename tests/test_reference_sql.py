"""Each job with reference SQL returns the same rows as that SQL run by DuckDB
over the same tables."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone
from decimal import Decimal

import duckdb
import pytest

from shelfwise.plans import exchange, reports
from shelfwise.plans.reference_sql import reference_sql

TABLES = ["stock_history", "period_fixes", "report_uploads", "report_rows", "column_contract", "sales_archive"]


def jobs():
    out = {}
    for name in reference_sql():
        for module in (reports, exchange):
            if hasattr(module, name):
                out[name] = getattr(module, name)
    return out


def norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def canon(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(jobs()))
def test_job_matches_reference_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    got = jobs()[name](spark, folder)
    want = duck(folder, reference_sql()[name])
    assert canon(got.collect()) == canon(want)

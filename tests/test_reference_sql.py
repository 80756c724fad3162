"""Every query that has reference SQL returns the same rows as DuckDB does.

The SQL restates the cleaning pipeline independently; rows are compared as
multisets, doubles to six decimals.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pytest

from starmart import jobs
from starmart.oracles import reference_sql

TABLES = ("survey_responses", "country_master", "cost_indices", "name_rules", "source_files", "answer_deliveries")
SQL = reference_sql()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if math.isfinite(v) else v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, sf001, duck, name):
    got = _rows(getattr(jobs, name)(spark, sf001).collect())
    want = _rows(duck.sql(SQL[name]).fetchall())
    assert len(got) == len(want)
    assert got == want

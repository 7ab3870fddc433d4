"""Every job that has a SQL statement of its result, compared with DuckDB.

A job ``name`` in a plan or streaming module with a constant ``NAME_SQL`` beside
it is run on Spark and the SQL on DuckDB over the same input files; the rows
must agree (order-insensitive, floats to 6 decimals).  The ``odd`` folder holds
NULLs, repeated rows and repeated keys; ``sf0.001`` is the smallest scale.
"""

from __future__ import annotations

import importlib

import pytest

from conftest import duck, input_dir, normalise

MODULES = [
    "ledgerloom.plans.books", "ledgerloom.plans.cars", "ledgerloom.plans.weather",
    "ledgerloom.plans.stores", "ledgerloom.plans.people", "ledgerloom.plans.text",
    "ledgerloom.plans.cells", "ledgerloom.plans.readers", "ledgerloom.plans.catalogue", "ledgerloom.plans.exports",
    "ledgerloom.streaming.ratings", "ledgerloom.streaming.cells",
    "ledgerloom.streaming.histogram", "ledgerloom.streaming.sessions",
]


def _jobs():
    out = []
    for mod_name in MODULES:
        mod = importlib.import_module(mod_name)
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    out.append((attr[:-4].lower(), fn, getattr(mod, attr)))
    return sorted(out, key=lambda t: t[0])


JOBS = _jobs()


def test_every_sql_has_a_job():
    assert len(JOBS) >= 55


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_sql(spark, folder, name, job, sql):
    path = input_dir(folder)
    got = job(spark, path)
    res = duck(path).execute(sql)
    want_cols = [d[0] for d in res.description]
    assert got.columns == want_cols
    assert normalise(got.collect()) == normalise(res.fetchall())

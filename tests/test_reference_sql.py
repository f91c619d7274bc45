"""Each job with a reference SQL statement gives the same rows as DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from conftest import duck

from notilake.plans import analytics, clinical, diagnostics, timeseries

CASES = [
    (analytics, "notifications_by_state"),
    (analytics, "notifications_by_city"),
    (analytics, "notifications_by_health_unit"),
    (analytics, "flagged_rate_by_pregnancy"),
    (analytics, "flagged_rate_by_schooling"),
    (analytics, "flagged_rate_by_profession"),
    (analytics, "flagged_rate_by_age"),
    (analytics, "notification_rate_by_city"),
    (analytics, "notification_rate_by_state"),
    (analytics, "top_cities_by_rate_per_state"),
    (analytics, "top_health_units"),
    (analytics, "state_city_rollup"),
    (analytics, "spatial_grid_density"),
    (analytics, "cities_without_notifications"),
    (analytics, "match_rate_by_state"),
    (analytics, "notifications_vs_geography"),
    (analytics, "notifications_by_region"),
]
CASES += [(clinical, n) for n in getattr(clinical, "SQL_CASES", [])]
CASES += [(diagnostics, n) for n in getattr(diagnostics, "SQL_CASES", [])]
CASES += [(timeseries, n) for n in getattr(timeseries, "SQL_CASES", [])]


def _key(row):
    return tuple((v is None, f"{v:.6e}" if isinstance(v, float) else str(v)) for v in row)


def _norm(v):
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, dt.datetime):
        return v.date()
    return v


def same_rows(got, want) -> bool:
    got = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    if len(got) != len(want):
        return False
    for a, b in zip(got, want):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return False
                elif not math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-9):
                    return False
            elif x != y:
                return False
    return True


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    root = os.path.join(data_dir, request.param)
    return root, duck(root)


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_sql(spark, tables, module, name):
    root, con = tables
    got = getattr(module, name)(spark, root).collect()
    want = con.execute(getattr(module, name.upper() + "_SQL")).fetchall()
    assert len(got) == len(want)
    assert same_rows([tuple(r) for r in got], want)

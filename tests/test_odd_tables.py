"""Jobs without reference SQL run on the tables with nulls and repeats."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from notilake.plans import approx, diagnostics, ingest, models, spatial

JOBS = [
    approx.approx_distinct_units_by_state, approx.approx_age_quantiles_by_state,
    approx.approx_reporting_delay_quantiles, approx.approx_top_cities,
    diagnostics.preview_rows, diagnostics.table_shapes,
    spatial.polygon_measures, spatial.centroid_consistency, spatial.nearby_city_pairs,
    spatial.unit_city_components, ingest.ingest_notification_files, models.icu_risk_model,
]


@pytest.fixture(scope="module")
def odd_root(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_runs_on_odd_tables(spark, odd_root, job):
    df = job(spark, odd_root)
    assert df.count() > 0


def test_preview_is_ordered(spark, odd_root):
    rows = diagnostics.preview_rows(spark, odd_root, n=7).collect()
    keys = [(r.key_3 is not None, r.key_3 or "", r.cod_district_full or -1) for r in rows]
    assert len(rows) == 7 and keys == sorted(keys)


def test_table_shapes_cover_inputs_and_lake(spark, odd_root):
    shapes = {r.table_name: (r.n_rows, r.n_columns) for r in diagnostics.table_shapes(spark, odd_root).collect()}
    assert shapes["notifications"][1] == 43
    assert shapes["geographic_info"][1] == 18 and shapes["characteristics"][1] == 21
    assert shapes["illness"][0] == shapes["notifications"][0]


def test_nearby_pairs_ordered_and_bounded(spark, odd_root):
    pairs = spatial.nearby_city_pairs(spark, odd_root)
    assert pairs.where((F.col("key_3_a") >= F.col("key_3_b")) | (F.col("distance") > 0.1)).count() == 0

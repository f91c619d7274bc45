"""Jobs over the patient fact, compared with their reference SQL in DuckDB."""

from __future__ import annotations

from conftest import duck, duck_rows, rows_of

from notilake.plans import analytics


def test_notifications_by_state_matches_sql(spark, mid_root):
    got = rows_of(analytics.notifications_by_state(spark, mid_root))
    want = duck_rows(duck(mid_root), analytics.NOTIFICATIONS_BY_STATE_SQL)
    assert got == want


def test_by_state_adds_up(spark, small_root):
    from notilake.plans.model import Lake

    total = Lake(spark, small_root).characteristics.count()
    rows = analytics.notifications_by_state(spark, small_root).collect()
    assert sum(r.n_notifications for r in rows) == total

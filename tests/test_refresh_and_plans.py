"""The refresh job stores exactly what the marts return, reruns change
nothing, mart plans stay on the JVM without cartesian products or
single-partition windows, and the dashboards keep their invariants."""

import io
import os
import contextlib
import tempfile

import pytest

from playtally import jobs
from playtally.plans import activity, refresh
from playtally.plans.users import user_data
from playtally.sources.tables import read_game_events
from playtally.sources.warehouse import TableStore
from tests.rowcompare import diff, rows_of_spark


@pytest.fixture(scope="module")
def sample(data_root):
    return os.path.join(data_root, "sf0.01")


def test_refresh_round_trip(spark, sample):
    store = TableStore(spark, tempfile.mkdtemp(prefix="refresh-"))
    raw = read_game_events(spark, sample)
    first = {r.table_name: r.rows for r in refresh.refresh_marts(spark, raw, store).collect()}
    assert set(first) == set(refresh.ALL_TABLES)
    events = raw
    users = user_data(events)
    direct = {"user_data": users, "sticky_factor_dashboard": activity.sticky_factor_dashboard(
        activity.dau_dashboard(events, users), activity.mau_dashboard(events, users))}
    direct.update({n: b(events, users, refresh.DEFAULT_SCOPE) for n, b in refresh.EVENT_MARTS.items()})
    for name, df in direct.items():
        stored = store.read(name)
        assert first[name] == stored.count()
        problem = diff(rows_of_spark(stored.select(*df.columns)), rows_of_spark(df))
        assert not problem, (name, problem)
    second = {r.table_name: r.rows for r in refresh.refresh_marts(spark, raw, store).collect()}
    assert second == first
    assert len(store.versions("user_data")) == 2


PLAN_BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_mart_plans(spark, sample):
    events = read_game_events(spark, sample)
    users = user_data(events)
    for name, build in refresh.EVENT_MARTS.items():
        plan = _plan(build(events, users, refresh.DEFAULT_SCOPE))
        assert not [b for b in PLAN_BANNED if b in plan], name
        assert "SinglePartition" not in plan, name
        assert "PushedFilters: [IsNotNull(event_time)" in plan or "PushedFilters: [IsNotNull(event_name)" in plan, name

"""Approximate jobs stay within their stated error of the exact answers."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from playtally import jobs
from playtally.plans.approximate import QUANTILES, active_dates
from playtally.plans.users import user_data
from playtally.sources.tables import read_game_events
from playtally.plans.common import in_scope_rows


def _within(est, exact):
    err = abs(est - exact)
    return err <= max(0.10 * exact, 2), err <= 0.05 * exact


@pytest.mark.parametrize(
    "name,key,exact_sql",
    [
        ("approx_dau", ["date", "platform", "country"], "dau"),
        ("approx_mau", ["month_start", "platform", "country", "utm_campaign"], "mau"),
        ("approx_cohort_retention", ["install_week", "week_offset"], "users"),
    ],
)
def test_distinct_estimates(spark, data_root, name, key, exact_sql):
    d = os.path.join(data_root, "sf0.01")
    events = read_game_events(spark, d)
    users = user_data(events)
    rows = in_scope_rows(events).select("user_id", "event_time")
    if name == "approx_dau":
        exact = rows.join(users, "user_id").groupBy(F.to_date("event_time").alias("date"), "platform", "country")
    elif name == "approx_mau":
        exact = rows.join(users, "user_id").groupBy(
            F.trunc(F.to_date("event_time"), "month").alias("month_start"), "platform", "country", "utm_campaign"
        )
    else:
        exact = rows.join(
            users.select("user_id", F.to_date(F.date_trunc("week", "install_time")).alias("install_week")), "user_id"
        ).groupBy(
            "install_week",
            (F.datediff(F.to_date(F.date_trunc("week", "event_time")), "install_week") / 7).cast("bigint").alias("week_offset"),
        )
    exact = {tuple(r[:-1]): r[-1] for r in exact.agg(F.count_distinct("user_id")).collect()}
    est = {tuple(r[:-1]): r[-1] for r in getattr(jobs, name)(spark, d).select(*key, exact_sql).collect()}
    assert set(est) == set(exact)
    checks = [_within(est[k], exact[k]) for k in exact]
    assert all(a for a, _ in checks)
    assert sum(b for _, b in checks) >= 0.99 * len(checks)


def _rank_ok(values, v, q):
    values = np.asarray(values, dtype=float)
    return (values < v).mean() <= q + 0.01 and (values <= v).mean() >= q - 0.01 and v in values


def test_payment_quantiles(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    ingest = jobs.ingest_game_events(spark, d)
    users = user_data(read_game_events(spark, d)).select("user_id", "country")
    pays = (
        ingest.select("user_id", "event_name", "amount", "event_time", "app_version")
        .filter(
            (F.col("event_name") == "payment_completed")
            & F.col("amount").isNotNull()
            & F.col("event_time").between("2026-02-01", "2027-01-01 00:00:00")
            & (F.col("app_version") != "dashboards_test")
            & (F.col("app_version") >= "0.30.3")
        )
        .join(users, "user_id")
        .toPandas()
    )
    for r in jobs.approx_payment_quantiles(spark, d).collect():
        vals = pays[pays.country == r.country].amount.astype(float).to_numpy()
        assert r.payments == len(vals)
        for q in QUANTILES:
            assert _rank_ok(vals, float(r[f"p{round(q * 100)}"]), q)


def test_top_heroines_ranked(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    out = jobs.approx_top_heroines(spark, d).collect()
    by_month = {}
    for r in out:
        by_month.setdefault(r.month_start, []).append(r)
    for rows in by_month.values():
        ranks = sorted(r.rank for r in rows)
        assert ranks == list(range(1, len(rows) + 1)) and len(rows) <= 5
        counts = [r.appearances for r in sorted(rows, key=lambda r: r.rank)]
        assert counts == sorted(counts, reverse=True)


def test_sample_users_is_whole_players(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    events = read_game_events(spark, d)
    sample = jobs.sample_users(spark, d)
    picked = {r.user_id for r in sample.select("user_id").distinct().collect()}
    n = events.select("user_id").distinct().count()
    f = 0.01
    assert abs(len(picked) - f * n) <= 4 * (n * f * (1 - f)) ** 0.5
    whole = events.filter(F.col("user_id").isin(list(picked))).count() if picked else 0
    assert sample.count() == whole
    assert {r.user_id for r in jobs.sample_users(spark, d).select("user_id").distinct().collect()} == picked


def test_active_dates_are_exact(spark, data_root):
    events = read_game_events(spark, os.path.join(data_root, "sf0.001"))
    expected = {}
    for r in in_scope_rows(events).select("user_id", F.to_date("event_time").alias("date")).distinct().collect():
        expected.setdefault(r.user_id, []).append(r.date)
    assert {r.user_id: r.dates for r in active_dates(events).collect()} == {k: sorted(v) for k, v in expected.items()}

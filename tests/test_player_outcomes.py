"""Survival, purchase paths, level breaks, exports and campaign spend, on rows made up for these tests."""

import datetime as dt
import itertools
import json
import random
from decimal import Decimal

import numpy as np
import pytest

from playtally.plans import breaks, engagement, monetization, player_export, purchase_paths, winback
from playtally.plans.users import user_data
from playtally.sources.tables import CAMPAIGN_SPEND_SCHEMA, SCHEMAS
from tests.test_marts_cases import Log, t


def test_survival_counts_players_who_still_play_fairly(spark):
    log = Log()
    for user, first, last in ((1, t(1, 0), t(1, 5)), (2, t(28, 0, month=12), t(30, 5, month=12)), (3, t(1, 0), t(4, 5))):
        log.add(user, first, "login").add(user, last, "login")
    events = log.df(spark)
    found = engagement.player_survival(events, user_data(events)).orderBy("day").collect()
    assert [(r.day, r.at_risk, r.stopped) for r in found] == [(0, 3, 1), (1, 2, 0), (2, 2, 0), (3, 1, 1)]
    assert [r.survival for r in found] == pytest.approx([2 / 3, 2 / 3, 2 / 3, 0])


def walk(paths, removed=None):
    """Chance of a purchase from the start and from each event, by following every step many times."""
    steps = {}
    for path in paths:
        for a, b in itertools.pairwise(["<start>", *path]):
            steps.setdefault(a, []).append(b)
    chance = dict.fromkeys(steps, 0.0) | {"<paid>": 1.0, "<quit>": 0.0}
    for _ in range(2000):
        for a, nexts in steps.items():
            chance[a] = 0.0 if a == removed else sum(chance[b] for b in nexts) / len(nexts)
    return chance


def test_purchase_drivers_equal_a_plain_walk(spark):
    rng = random.Random(5)
    log, paths = Log(), []
    for user in range(30):
        names = [rng.choice(["login", "shop_open", "START", "battle_finish"]) for _ in range(rng.randint(0, 6))]
        pays = rng.random() < 0.4 or not names
        for k, name in enumerate([*names, *(["payment_completed", "login", "payment_completed", "after"] if pays else [])]):
            log.add(user, t(1 + k // 3, 10 + k), name)
        paths.append([*names, "<paid>" if pays else "<quit>"])
    log.rows += log.rows[:20]
    whole = walk(paths)
    found = {r.event_name: r for r in purchase_paths.purchase_drivers(log.df(spark)).collect()}
    assert set(found) == {name for path in paths for name in path[:-1]}
    for name, r in found.items():
        assert r.users == sum(name in path for path in paths)
        assert r.chance == pytest.approx(whole[name])
        assert r.removal_effect == pytest.approx(1 - walk(paths, name)["<start>"] / whole["<start>"])


def test_drivers_without_purchases_have_no_effect(spark):
    found = purchase_paths.purchase_drivers(Log().add(1, t(1, 1), "login").df(spark)).collect()
    assert [tuple(r) for r in found] == [("login", 1, 0.0, None)]
    assert purchase_paths.purchase_drivers(Log().add(1, t(1, 1), "login", version="0.1").df(spark)).count() == 0


def split_cost(values, runs):
    price = breaks.RUN_PRICE * np.mean(np.diff(values) ** 2) / 2 * np.log(len(values))
    return sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + price for a, b in runs)


def test_runs_are_the_cheapest_of_all_splits():
    rng = np.random.default_rng(3)
    for _ in range(30):
        values = np.repeat(rng.integers(0, 60, 4), 4) + rng.normal(0, 1, 16)
        cuts = [(0, *c, 16) for k in range(6) for c in itertools.combinations(range(1, 16), k)]
        splits = [list(itertools.pairwise(c)) for c in cuts if min(np.diff(c)) >= 3]
        found = breaks.best_runs(values, least=3)
        assert [a for a, _ in found[1:]] == [b for _, b in found[:-1]] and (found[0][0], found[-1][1]) == (0, 16)
        assert split_cost(values, found) == pytest.approx(min(split_cost(values, s) for s in splits), rel=1e-9)
    assert breaks.best_runs(np.full(334, 0.1)) == [(0, 334)]


def test_breaks_fill_days_without_rows(spark):
    rows = [(dt.date(2026, 3, 1) + dt.timedelta(days=k), "ios", "US", 100 + k % 2, Decimal(0)) for k in range(60)]
    rows += [(dt.date(2027, 1, 1), "web", "US", 5, Decimal(1))]
    table = spark.createDataFrame(rows, "date date, platform string, country string, dau long, total_revenue decimal(19,4)")
    found = breaks.kpi_breaks(table).orderBy("platform", "metric", "run_start").collect()
    players = [r for r in found if (r.platform, r.metric) == ("ios", "dau")]
    assert [r.run_start for r in players] == [dt.date(2026, 2, 1), dt.date(2026, 3, 1), dt.date(2026, 4, 30)]
    assert [r.level for r in players] == pytest.approx([0, 100.5, 0]) and [r.change for r in players] == [None, 100.5, -100.5]
    assert [tuple(r)[2:] for r in found if r.platform == "web"] == [(m, dt.date(2026, 2, 1), dt.date(2026, 12, 31), 0.0, None) for m in ("dau", "total_revenue")]


def test_export_holds_every_distinct_row_unchanged(spark):
    log = Log().add(1, t(1, 10), "login").add(2, t(1, 10), "login")
    log.rows += [log.rows[0], (7, 1, dt.datetime(1970, 1, 1), t(2, 1), "x", "dashboards_test", '{"cut": "o')]  # cut off on purpose
    tables = {name: spark.createDataFrame([], SCHEMAS[name]) for name in player_export.RECORD_TIMES} | {"game_events": log.df(spark)}
    tables["arena_matches"] = spark.createDataFrame([(5, 1, t(3, 1), ["A", None], "win")] * 2, SCHEMAS["arena_matches"])
    asked = spark.createDataFrame([(1,), (1,), (99,)], "user_id long")
    found = player_export.export_player_data(tables, asked).orderBy("source", "record_time").collect()
    assert [(r.user_id, r.source) for r in found] == [(1, "arena_matches"), (1, "game_events"), (1, "game_events")]
    assert json.loads(found[0].record) == {"match_id": 5, "user_id": 1, "match_time": "2026-03-03T01:00:00.000Z", "heroines": ["A", None], "result": "win"}
    assert json.loads(found[1].record)["parameters"] == '{"cut": "o'


def test_a_campaigns_case_does_not_count_its_spend_twice(spark):
    day, loaded = dt.date(2026, 3, 1), t(2, 1)
    rows = [(day, name, "ads", "US", Decimal("10.00"), 5, 1, loaded) for name in ("Spring", "spring")]
    rows += [(day, "SPRING", "ads", "DE", Decimal("2.50"), 5, 1, loaded), (day, "spring", "ads", "DE", Decimal("9.00"), 5, 1, t(1, 1))]
    spend = spark.createDataFrame(rows, CAMPAIGN_SPEND_SCHEMA)
    events = Log().add(1, t(1, 10), "registered", get_request={"utm_campaign": "sPring"}).df(spark)
    found = monetization.campaign_roas(events, user_data(events), spend).collect()
    assert [(r.utm_campaign, r.installs, r.spend_usd, r.cpi) for r in found] == [("spring", 1, Decimal("12.50"), 12.5)]


def test_late_rows_never_change_an_earlier_winback_list(spark):
    now = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    log = Log().add(1, t(20, 10, month=4), "login").add(2, t(28, 10, month=4), "login").add(3, t(1, 0), "login").add(4, t(20, 10, month=4), "login")
    flags = spark.createDataFrame([(4, "bot", t(1, 1), "ops", "", t(25, 1, month=5)), (1, "vip", t(1, 1), "ops", "", None)], SCHEMAS["account_flags"])
    found = {r.user_id: r.change for r in winback.winback_audience(log.df(spark), flags, now).collect()}
    assert found == {1: "kept", 2: "added", 3: "removed", 4: "added"}  # 4 was barred a week before
    log.rows.append((99, 1, t(30, 1, month=5), t(2, 1, month=6), "login", "0.30.3", "{}"))
    assert {r.user_id: r.change for r in winback.winback_audience(log.df(spark), flags, now).collect()} == found

"""The test's decision, heroine effects and tables by name, on rows made up here."""

import datetime as dt
import json
import math

import numpy as np
import pytest

from playtally.plans.balance import heroine_balance_model
from playtally.plans.effects import experiment_decision
from playtally.plans.users import user_data
from playtally.sources.tables import ACCOUNT_FLAGS_SCHEMA, ARENA_MATCHES_SCHEMA, GAME_EVENTS_SCHEMA
from playtally.sources.warehouse import TableStore

START = dt.datetime(2026, 3, 1, 10)


def registered(user, arm, battles):
    payload = json.dumps({"ab_tests": {"no_jokers": arm}})
    names = ["registered"] + ["battle_finish"] * battles
    return [(user * 100 + i, user, START, START, name, "0.30.3", payload) for i, name in enumerate(names)]


def test_decision_compares_the_arms_without_flagged_accounts(spark):
    rows = [r for user, arm, n in [(1, "true", 4), (2, "true", 6), (3, "false", 1), (4, "false", 3), (5, "false", 99)] for r in registered(user, arm, n)]
    events = spark.createDataFrame(rows, GAME_EVENTS_SCHEMA)
    flags = spark.createDataFrame([(5, "bot", START, "ops", "made up", None), (1, "bot", START, "ops", "made up", START)], ACCOUNT_FLAGS_SCHEMA)
    found = {r.metric: r for r in experiment_decision(events, user_data(events), flags).collect()}
    battles = found["battles"]
    assert (battles.users_true, battles.users_false, battles.mean_true, battles.mean_false) == (2, 2, 5.0, 2.0)
    assert battles.se == pytest.approx(math.sqrt(2)) and battles.p_value == pytest.approx(math.erfc(1.5))
    assert battles.split_p_value == pytest.approx(1.0)
    assert found["payer"].diff == 0 and found["payer"].p_value is None


def test_decision_without_players_is_null(spark):
    events = spark.createDataFrame([], GAME_EVENTS_SCHEMA)
    rows = experiment_decision(events, user_data(events), spark.createDataFrame([], ACCOUNT_FLAGS_SCHEMA)).collect()
    assert len(rows) == 5 and all(r.users_true == 0 and r.diff is None and r.split_p_value is None for r in rows)


def test_heroine_effects_minimise_the_penalised_loss(spark):
    names, rng = ["Ada", "Bea", "Cleo", "Dot"], np.random.default_rng(3)
    rows = []
    for i in range(200):
        team = [names[k] for k in rng.choice(4, 2, replace=False)]
        rows.append((i, i, START, [*team, team[0], None], "win" if rng.random() < (0.8 if "Ada" in team else 0.4) else "lose"))
    rows += [(900, 1, START, None, "win"), (901, 1, START, ["Ada"], "draw"), rows[0]]
    found = {r.heroine: r for r in heroine_balance_model(spark.createDataFrame(rows, ARENA_MATCHES_SCHEMA)).collect()}
    assert set(found) == set(names) and found["Ada"].matches == sum("Ada" in r[3] for r in rows[:200])
    # Newton's method on the same loss.
    x = np.array([[1.0, *[float(n in r[3]) for n in names]] for r in rows[:200]])
    y, w = np.array([r[4] == "win" for r in rows[:200]], float), np.zeros(5)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + np.eye(5), x.T @ (p - y) + w)
    assert [found[n].odds_ratio for n in names] == pytest.approx(np.exp(w[1:]).tolist(), rel=1e-5)


def test_names_show_the_newest_complete_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for run in ("1", "2"):
        store.write("named_for_test", spark.createDataFrame([(run,)], "run string"), run)
        store.show_newest(["named_for_test"])
        assert spark.table("named_for_test").first().run == run
    spark.sql("DROP VIEW named_for_test")

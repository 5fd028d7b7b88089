"""Hand-worked cases for the dashboards, on rows built here (all made up)."""

import datetime as dt
import json

from pyspark.sql import functions as F

from playtally.functions.payload import amount_value, payload_is_object, step_number, with_payload
from playtally.plans import activity, battles, cohorts
from playtally.plans.users import user_data

RAW = "event_id long, user_id long, event_time timestamp, received_time timestamp, event_name string, app_version string, parameters string"


class Log:
    """Builds a small event log row by row."""

    def __init__(self):
        self.rows = []

    def add(self, user, when, name, version="0.30.3", **payload):
        eid = len(self.rows) + 1
        p = json.dumps(payload) if payload is not None else None
        self.rows.append((eid, user, when, when, name, version, p))
        return self

    def df(self, spark):
        return spark.createDataFrame(self.rows, RAW)


def t(day, h, m=0, s=0, month=3):
    return dt.datetime(2026, month, day, h, m, s)


def test_payload_amounts_and_steps(spark):
    df = spark.createDataFrame(
        [("1.99999", "tut_007_x"), ("100000", "a_01_b_02_c"), ("abc", "t_000_x"), ("-2.50009", "intro")],
        "a string, s string",
    )
    got = df.select(amount_value(F.col("a")).cast("string"), step_number(F.col("s"))).collect()
    assert [tuple(r) for r in got] == [("1.9999", 7), (None, 2), (None, 0), ("-2.5000", None)]


def test_a_payload_is_one_whole_object(spark):
    good = ["{}", ' {"a": {"b": [1, "}"]}} \n', '{"a": 1, "a": 2}']
    # Broken on purpose.
    bad = [None, "", "null", "[1]", '"a"', '{"a": 1', '{"a":1}{"b":2}', '{"a":1} x}', '{"a":1},{"b":2}', '{"a":1},"b":{}', '{"a":1}},{"b":2}', '{"a":1}],[{}']
    rows = spark.createDataFrame([(p,) for p in good + bad], "parameters string")
    assert [r[0] for r in rows.select(payload_is_object()).collect()] == [True] * len(good) + [False] * len(bad)


def test_user_dimension_rules(spark):
    log = Log()
    log.add(1, t(1, 10), "login", platform="ios", country="")
    log.add(1, t(1, 11), "registered", platform="android",
            get_request={"utm_campaign": "camp"}, ab_tests={"no_jokers": True})
    log.add(1, t(1, 12), "login")  # no platform key
    log.add(2, t(2, 10), "login", platform="ios")
    log.add(2, t(2, 11), "login", platform="android")
    log.add(3, t(2, 10), "login", version="0.30.10", platform="ios")  # out of scope
    log.rows.append((99, 4, t(2, 10), t(2, 10), "login", "0.31.0", "{\"platform\":\"io"))  # truncated on purpose
    users = {r.user_id: r for r in user_data(log.df(spark)).collect()}
    assert set(users) == {1, 2, 4}
    assert users[1].platform == "android" and users[1].country == "other"
    assert users[1].utm_campaign == "camp" and users[1].ab_jockers == "true"
    assert users[1].app_version == "0.30.3" and users[1].install_time == t(1, 10)
    assert users[2].platform == "android"  # tie goes to the smaller string
    assert users[2].app_version == "" and users[2].utm_campaign == "other"
    assert users[4].platform == "other"


def test_unregistered_player_only_in_event_scoped_dashboards(spark):
    log = Log().add(1, t(1, 10), "login", platform="ios")
    ev = log.df(spark)
    users = user_data(ev)
    assert activity.dau_dashboard(ev, users).count() == 0
    assert activity.mau_dashboard(ev, users).count() == 1
    row = activity.dau_dashboard_event_scope(ev, users).first()
    assert row.app_version == "" and row.utm_campaign == "other" and row.installs == 1


def test_test_build_payment_counts_in_daily_not_hourly(spark):
    log = Log()
    log.add(1, t(1, 10), "registered", platform="ios")
    log.add(1, t(1, 11), "payment_completed", version="dashboards_test", amount="1.99")
    ev = log.df(spark)
    users = user_data(ev)
    d = activity.dau_dashboard(ev, users).collect()
    assert sum(r.payments for r in d) == 1
    h = activity.hourly_tech_monitor(ev, users).collect()
    assert sum(r.payments for r in h) == 0


def test_installer_logins_counted_on_install_date(spark):
    log = Log()
    log.add(1, t(1, 10), "registered", platform="ios")
    log.add(1, t(5, 10), "login", platform="ios")
    ev = log.df(spark)
    rows = {r.date.day: r for r in activity.dau_dashboard(ev, user_data(ev)).collect()}
    assert rows[1].installs == 1 and rows[1].logins == 1
    assert rows[5].installs == 0 and rows[5].logins == 0


def test_scope_is_literal(spark):
    log = Log()
    log.add(1, t(1, 10), "login", version="0.4.0")
    log.add(2, t(1, 10), "login", version="0.30.10")
    log.add(3, dt.datetime(2027, 1, 1, 0, 0, 0), "login")
    log.add(4, dt.datetime(2027, 1, 1, 0, 0, 1), "login")
    assert {r.user_id for r in user_data(log.df(spark)).collect()} == {1, 3}


def test_rolling_day_retention(spark):
    log = Log()
    log.add(1, dt.datetime(2026, 2, 1, 23, 30), "registered")
    log.add(1, dt.datetime(2026, 2, 2, 22, 59), "login")
    log.add(1, dt.datetime(2026, 2, 2, 23, 0), "login")
    ev = log.df(spark)
    days = sorted(r.day for r in cohorts.retention_dashboard(ev, user_data(ev)).collect())
    assert days == [0, 1]


def test_cohort_size_is_largest_segment(spark):
    log = Log()
    for u in range(3):
        log.add(u, t(1, 10), "registered", platform="android", get_request={"utm_campaign": "c"})
    for u in range(3, 5):
        log.add(u, t(1, 10), "registered", platform="ios", get_request={"utm_campaign": "c"})
    ev = log.df(spark)
    users = user_data(ev)
    assert {r.cohort_size for r in cohorts.retention_dashboard(ev, users).collect()} == {3}
    full = {r.platform: r.cohort_size for r in cohorts.retention_full_cohort(ev, users).collect()}
    assert full == {"android": 3, "ios": 2}


def test_lineups(spark):
    log = Log()
    log.add(1, t(1, 10, 0), "battle_start", heroines=[])
    log.add(1, t(1, 10, 1), "battle_start")
    log.add(1, t(1, 10, 2), "battle_start", heroines=["a", "a"])
    ev = log.df(spark)
    got = sorted((r.battle_number, r.heroine, r.users) for r in battles.heroines_by_battle(ev, user_data(ev)).collect())
    assert got == [(1, "_none", 1), (2, "_none", 1), (3, "a", 1)]


def test_abandonment(spark):
    log = Log()
    log.add(1, t(1, 9), "registered")
    for i, (w, l) in enumerate([(1, 1), (1, 1), (9, 9), (10, 2)]):
        log.add(1, t(1, 10, i), "battle_finish", result="win", round_results=[True] * w + [False] * l)
    ev = log.df(spark)
    got = sorted((r.battle_number, r.leaved) for r in battles.battle_stat(ev, user_data(ev)).collect())
    assert got == [(1, 0), (2, 0), (3, 1), (4, 0)]


def test_no_mau_match_gives_zero_and_null(spark):
    log = Log()
    log.add(1, t(1, 10, month=2), "registered")
    log.add(1, t(1, 10, month=3), "login", version="0.31.0")
    ev = with_payload(log.df(spark))
    users = user_data(ev)
    sticky = activity.sticky_factor_dashboard(
        activity.dau_dashboard(ev, users), activity.mau_dashboard(ev, users)
    )
    march = [r for r in sticky.collect() if r.date.month == 3]
    assert march and all(r.mau == 0 and r.sticky_dau_mau is None for r in march)


def test_version_scope_event_keeps_unregistered_players(spark):
    log = Log()
    log.add(1, t(1, 10), "tutorial", step="tut_003_x")
    log.add(1, t(1, 11), "battle_finish", result="win", round_results=[True])
    ev = log.df(spark)
    users = user_data(ev)
    assert cohorts.tutorial(ev, users).count() == 0
    row = cohorts.tutorial(ev, users, version_scope="event").first()
    assert (row.step_name, row.step, row["count"], row.app_version) == ("tutorial", 3, 1, "")
    assert battles.battle_stat(ev, users).count() == 0
    assert battles.battle_stat(ev, users, version_scope="event").first().battles == 1


def test_retention_cohort_keys_at_full_grain(spark):
    log = Log()
    for u in range(3):
        log.add(u, t(1, 10), "registered", platform="android", get_request={"utm_campaign": "c"})
    for u in range(3, 5):
        log.add(u, t(1, 10), "registered", platform="ios", get_request={"utm_campaign": "c"})
    ev = log.df(spark)
    keys = ("install_date", "utm_campaign", "platform", "country", "app_version")
    got = {r.platform: r.cohort_size for r in cohorts.retention_dashboard(ev, user_data(ev), cohort_keys=keys).collect()}
    assert got == {"android": 3, "ios": 2}

"""Player segments are a Lloyd fixed point; bot scores rank flagged accounts first."""

import os

import numpy as np

from playtally import jobs
from playtally.plans import forecasting
from playtally.sources.tables import read_account_flags


def test_segments_fixed_point(spark, data_root):
    seg = jobs.player_segments(spark, os.path.join(data_root, "sf0.01")).toPandas()
    X = seg[["x1", "x2", "x3", "x4"]].to_numpy()
    s = seg["segment"].to_numpy()
    assert set(s) == {0, 1, 2, 3}
    centres = np.array([X[s == i].mean(axis=0) for i in range(4)])
    dist = ((X[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
    own = dist[np.arange(len(s)), s]
    assert (own <= dist.min(axis=1) * (1 + 1e-9) + 1e-12).all()
    assert np.allclose(X.mean(axis=0), 0, atol=1e-9)


def test_bot_scores_rank_flagged_accounts(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    scores = jobs.bot_detection(spark, d).toPandas()
    assert scores.bot_score.between(0, 1).all()
    flags = read_account_flags(spark, d).toPandas()
    bots = set(flags[(flags.flag == "bot") & flags.revoked_at.isna()].user_id)
    held_out = scores[scores.user_id % 2 == 1]
    pos = held_out[held_out.user_id.isin(bots)].bot_score.to_numpy()
    neg = held_out[~held_out.user_id.isin(bots)].bot_score.to_numpy()
    auc = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert auc >= 0.75


def auc(scores, labels):
    pos, neg = scores[labels], scores[~labels]
    return ((pos[:, None] > neg[None, :]).mean() + 0.5 * (pos[:, None] == neg[None, :]).mean()) if len(pos) and len(neg) else None


def test_churn_risk_ranks_players_it_did_not_learn_from(spark, data_root):
    events, users = jobs.events_and_users(spark, os.path.join(data_root, "sf0.1"))
    scored = forecasting.churn_prediction(events, users, hold_out_odd=True).toPandas()
    odd = scored[(scored.user_id % 2 == 1) & scored.churned.notna()]
    assert auc(odd.churn_risk.to_numpy(), odd.churned.to_numpy() == 1) > 0.6


def test_propensity_scores_each_player_who_never_paid(spark, data_root):
    events, users = jobs.events_and_users(spark, os.path.join(data_root, "sf0.01"))
    scored = forecasting.payer_propensity(events, users).toPandas()
    payers = jobs.top_spenders(spark, os.path.join(data_root, "sf0.01")).toPandas().user_id
    assert scored.user_id.is_unique and scored.propensity.between(0, 1).all()
    assert len(scored) and not scored.user_id.isin(payers).any()


def test_ids_for_recommendations_have_no_gaps(spark):
    ids = forecasting.dense_ids(spark.range(1000).selectExpr("id * 7 AS k"), "k", "n")
    assert sorted(r.n for r in ids.collect()) == list(range(1000))

"""Model and scoring jobs against a separate evaluation in plain NumPy over the same tables."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pytest

from absentia.operators import network as nn
from absentia.operators.importance import held_field_sums
from absentia.plans import scoring, validation
from absentia.plans.features import BUILD_FEATURE_TABLE_SQL

from . import plain_network as plain
from .compare import duck


@pytest.fixture(scope="module")
def root(small_root):
    return small_root


@pytest.fixture(scope="module")
def labelled(root):
    rows = plain.training_rows(root)
    x, order = plain.input_matrix(rows, root)
    prob, log_days = plain.network(root)(x)
    return rows.assign(prob=prob, log_days=log_days, days=np.expm1(prob * log_days)), x, order


@pytest.fixture(scope="module")
def scored_features(root):
    rows = duck(root).sql(BUILD_FEATURE_TABLE_SQL).df().sort_values(["player_id", "season_id"], ignore_index=True)
    prob, log_days = plain.network(root)(plain.input_matrix(rows, root)[0])
    return rows.assign(prob=prob, log_days=log_days, days=np.expm1(prob * log_days))


def test_network_predictions(spark, root, scored_features):
    got = scoring.predict_zero_inflated(spark, root).orderBy("player_id", "season_id").toPandas()
    assert (got["player_id"] == scored_features["player_id"]).all() and (got["season_id"] == scored_features["season_id"]).all()
    for column, want in (("prob", "prob"), ("log_days", "log_days"), ("predicted_days", "days")):
        assert np.allclose(got[column], scored_features[want], rtol=1e-9, atol=1e-9)


def test_top_risk_and_display_text(spark, root, scored_features):
    top = scoring.top_risk_fraction(spark, root).orderBy("rank").toPandas()
    want = scored_features.sort_values(["days", "player_id", "season_id"], ascending=[False, True, True])
    assert len(top) == math.floor(0.1 * len(want)) and list(top["rank"]) == list(range(1, len(top) + 1))
    assert np.allclose(top["predicted_days"], want["days"][: len(top)], rtol=1e-9)
    levels = {1: "No risk", 7: "Low", 21: "Medium", 60: "High", math.inf: "Severe"}
    texts = {(r.player_id, r.season_id): r for r in scoring.format_predictions(spark, root).collect()}
    assert len(texts) == len(want)
    for player, season, days in want[["player_id", "season_id", "days"]].itertuples(index=False):
        level = next(name for edge, name in levels.items() if days <= edge)
        assert texts[player, season].message == f"Predicted days missed: {days:.1f}, Risk level: {level}"


def test_loss_and_metrics_per_split(spark, root, labelled):
    rows, _, _ = labelled
    losses = {r["split"]: r for r in scoring.two_part_loss(spark, root, reg_weight=0.5).collect()}
    metrics = {r["split"]: r for r in scoring.network_split_metrics(spark, root).collect()}
    assert set(losses) == set(metrics) == set(rows["split"])
    for split, part in rows.groupby("split"):
        absent = part["next_season_days"] > 0
        bce = -np.where(absent, np.log(part["prob"]), np.log1p(-part["prob"])).mean()
        l1 = np.abs(part["log_days"] - part["log_next_season_days"])[absent].mean()
        assert losses[split]["loss"] == pytest.approx(bce + 0.5 * l1, rel=1e-9)
        got = metrics[split]
        want = plain.metrics(part["next_season_days"].to_numpy(), part["days"].clip(lower=0).to_numpy())
        assert (got["mae"], got["spearman"], got["top_capture"]) == pytest.approx(want, rel=1e-9)


def test_calibration_holds_all_rows(spark, root, labelled):
    rows, _, _ = labelled
    got = {(r["split"], r["tenth"]): r for r in validation.prediction_calibration(spark, root).collect()}
    assert sum(r["rows"] for r in got.values()) == len(rows)
    for split, part in rows.assign(p=rows["days"].clip(lower=0)).groupby("split"):
        part = part.assign(key=-part["p"].round(6)).sort_values(["key", "player_id", "season_id"])
        tenth = np.ceil(10 * np.arange(1, len(part) + 1) / len(part)).astype(int)
        for k, group in part.groupby(tenth):
            r = got[split, k]
            assert r["rows"] == len(group)
            want = (group["prob"].mean(), (group["next_season_days"] > 0).mean(), group["p"].mean(), group["next_season_days"].mean())
            assert (r["mean_prob"], r["injured_share"], r["mean_predicted_days"], r["mean_actual_days"]) == pytest.approx(want, rel=1e-9)


def test_input_importance_equals_scoring_every_field_anew(spark, root, labelled):
    rows, x, order = labelled
    apply = plain.network(root)
    means = x[(rows["split"] == "train").to_numpy()].mean(0)
    got = {(r["split"], r["feature"]): r for r in validation.network_input_importance(spark, root).collect()}
    assert len(got) == 22 * rows["split"].nunique()
    for feature, ids in order.groupby("feature").groups.items():
        held = x.copy()
        held[:, list(ids)] = means[list(ids)]
        prob, log_days = apply(held)
        days = np.expm1(prob * log_days)
        change, error = np.abs(days - rows["days"]), np.abs(rows["next_season_days"] - days.clip(min=0))
        for split in rows["split"].unique():
            own = rows["split"] == split
            r = got[split, feature]
            assert (r["mean_change"], r["held_mae"]) == pytest.approx((change[own].mean(), error[own].mean()), rel=1e-8, abs=1e-10)


def test_held_fields_over_many_rows_take_little_memory():
    rng = np.random.default_rng(3)
    net, fields = nn.Network.initial(5, seed=1), {"one": [2], "several": [0, 1, 4], "last": [3]}
    x, actual, group = rng.normal(size=(20_011, 5)), rng.uniform(0, 3, 20_011), rng.integers(0, 2, 20_011)
    means = x.mean(0)
    tracemalloc.start()
    got = held_field_sums(net, fields, means, x, actual, group, 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # One layer of all rows would take 41 MB.
    assert peak < 10e6
    given = nn.days(*nn.forward(net, x))
    for sums, ids in zip(got, fields.values()):
        held = x.copy()
        held[:, ids] = means[ids]
        days = nn.days(*nn.forward(net, held))
        for g in range(3):
            own = group == g
            want = own.sum(), np.abs(days - given)[own].sum(), np.abs(actual - days.clip(min=0))[own].sum()
            assert sums[g] == pytest.approx(want, rel=1e-10)


def test_history_gain_and_written_inputs(spark, root, labelled, tmp_path):
    rows, x, _ = labelled
    folder = str(tmp_path / "history")
    got = {r["model"]: r for r in validation.history_feature_gain(spark, root, output=folder).collect()}
    every = duck(root).sql(BUILD_FEATURE_TABLE_SQL).df()
    seasons = {p: list(zip(g["season_id"], g["total_days_missed"])) for p, g in every.groupby("player_id")}
    history = []
    for player, season in zip(rows["player_id"], rows["season_id"]):
        before = [days for s, days in seasons[player] if s < season]
        history.append((len(before), sum(before), sum(d > 0 for d in before)))
    written = spark.read.parquet(folder).toPandas().sort_values(["player_id", "season_id"])
    assert list(zip(written["prior_seasons"], written["prior_days"], written["prior_injured_seasons"])) == history
    train = ((rows["split"] == "train") & rows["log_next_season_days"].notna()).to_numpy()
    held = (rows["split"] == "validation").to_numpy()
    for model, inputs in (("season_only", x), ("with_history", np.column_stack([x, np.array(history, float)]))):
        intercept, weights = plain.ridge(inputs[train], rows["log_next_season_days"].to_numpy()[train])
        want = plain.metrics(rows["next_season_days"].to_numpy()[held], np.expm1(intercept + inputs[held] @ weights).round(6))
        r = got[model]
        assert r["inputs"] == inputs.shape[1]
        assert (r["mae"], r["spearman"], r["top_capture"]) == pytest.approx(want, rel=1e-6)

"""The saved network and its inputs evaluated in plain NumPy, straight from the Parquet tables."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

from absentia.plans import features

from .compare import duck


def training_rows(root: str) -> pd.DataFrame:
    """Labelled rows from the reference SQL, by player and season."""
    rows = duck(root).sql(features.BUILD_TRAINING_TABLE_SQL).df()
    return rows.sort_values(["player_id", "season_id"], ignore_index=True)


def input_matrix(rows: pd.DataFrame, root: str) -> tuple[np.ndarray, pd.DataFrame]:
    order = duckdb.sql(f"SELECT feature, category FROM '{root}/model_features.parquet' ORDER BY feature_id").df()
    columns = [
        (rows[feature] == category).to_numpy(float) if isinstance(category, str) else rows[feature].to_numpy(float)
        for feature, category in zip(order["feature"], order["category"])
    ]
    return np.column_stack(columns), order


def network(root: str):
    """A function from inputs to (prob, log_days), with every weight looked up by its table keys."""
    layers = {}
    for tensor, n_out, n_in in (("trunk1", 256, 25), ("trunk2", 128, 256), ("prob_head", 1, 128), ("days_head", 1, 128)):
        table = duckdb.sql(f"SELECT * FROM '{root}/model_weights.parquet' WHERE starts_with(tensor, '{tensor}.')").df()
        weight, bias = np.full((n_out, n_in), np.nan), np.full(n_out, np.nan)
        for name, out, into, value in zip(table["tensor"], table["out_idx"], table["in_idx"], table["value"]):
            if name.endswith(".bias"):
                bias[int(out)] = value
            else:
                weight[int(out), int(into)] = value
        layers[tensor] = weight, bias

    def apply(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        for tensor in ("trunk1", "trunk2"):
            x = np.clip(np.einsum("ni,oi->no", x, layers[tensor][0]) + layers[tensor][1], 0, None)
        prob, log_days = (np.einsum("ni,oi->no", x, layers[t][0])[:, 0] + layers[t][1][0] for t in ("prob_head", "days_head"))
        return 1 / (1 + np.exp(-prob)), log_days

    return apply


def metrics(actual: np.ndarray, predicted: np.ndarray) -> tuple[float, float, float | None]:
    """mae, Spearman's correlation and precision among the top tenth; rows come in key order, so ties fall right."""
    ranks = [pd.Series(v).rank().to_numpy() for v in (actual, predicted)]
    top = np.argsort(-predicted, kind="stable")[: math.floor(0.1 * len(actual))]
    share = float((actual[top] > 0).mean()) if len(top) else None
    return float(np.abs(actual - predicted).mean()), float(np.corrcoef(*ranks)[0, 1]), share


def ridge(x: np.ndarray, y: np.ndarray, alpha: float = 1.0) -> tuple[float, np.ndarray]:
    """Closed form on centred rows."""
    centred = x - x.mean(0)
    weights = np.linalg.solve(centred.T @ centred + alpha * np.eye(x.shape[1]), centred.T @ (y - y.mean()))
    return y.mean() - x.mean(0) @ weights, weights

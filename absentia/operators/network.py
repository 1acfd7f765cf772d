"""The two-head availability network: parameters, scoring and distributed training.

Architecture: input -> 256 -> 128 (each ReLU, dropout 0.2 while training),
then a sigmoid head for the chance of any absence and a linear head for log
days. The prediction is ``expm1(prob * log_days)`` (the product is taken in
log space on purpose).

Parameters live in a long table, one row per weight (tensor, out_idx, in_idx,
value), the same shape in which they are saved. They are a fixed-size
model (about 40 thousand numbers), so they are gathered once and broadcast;
rows are scored in Arrow batches with NumPy matrix products.

Training is data-parallel model averaging (Zinkevich et al., 2010): every
round the current parameters and Adam state (Kingma and Ba, 2015) are
broadcast, each partition runs mini-batches over its own rows, and the
results are averaged by row count through a Spark aggregation keyed by
parameter index, so the reduction itself is distributed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ..session import ship_package
from .vectorize import FeatureSlot

# Layer names and their (out, in) shapes given the input size and hidden sizes.
TENSORS = ("trunk1", "trunk2", "prob_head", "days_head")
HIDDEN = (256, 128)
DROPOUT = 0.2


def layer_shapes(input_dim: int, hidden: tuple[int, int] = HIDDEN) -> dict[str, tuple[int, int]]:
    return {
        "trunk1": (hidden[0], input_dim),
        "trunk2": (hidden[1], hidden[0]),
        "prob_head": (1, hidden[1]),
        "days_head": (1, hidden[1]),
    }


@dataclass
class Network:
    """Weights and biases by tensor name, plus the feature order and loss weight they belong to."""

    weights: dict[str, np.ndarray]
    biases: dict[str, np.ndarray]
    feature_order: list[FeatureSlot] = field(default_factory=list)
    reg_weight: float = 1.0
    version: str = "model"

    @property
    def input_dim(self) -> int:
        return self.weights["trunk1"].shape[1]

    @property
    def hidden(self) -> tuple[int, int]:
        return (self.weights["trunk1"].shape[0], self.weights["trunk2"].shape[0])

    # -- flat vector view, used by training --------------------------------
    def flat(self) -> np.ndarray:
        return np.concatenate(
            [np.concatenate([self.weights[t].ravel(), self.biases[t].ravel()]) for t in TENSORS]
        )

    def with_flat(self, vector: np.ndarray) -> "Network":
        weights, biases, pos = {}, {}, 0
        for t in TENSORS:
            o, i = self.weights[t].shape
            weights[t] = vector[pos : pos + o * i].reshape(o, i)
            pos += o * i
            biases[t] = vector[pos : pos + o].copy()
            pos += o
        return Network(weights, biases, self.feature_order, self.reg_weight, self.version)

    @staticmethod
    def initial(input_dim: int, seed: int, hidden: tuple[int, int] = HIDDEN, **kw) -> "Network":
        """Uniform(-1/sqrt(fan_in), 1/sqrt(fan_in)) weights and biases, seeded."""
        rng = np.random.default_rng(seed)
        weights, biases = {}, {}
        for t, (o, i) in layer_shapes(input_dim, hidden).items():
            bound = 1.0 / np.sqrt(i)
            weights[t] = rng.uniform(-bound, bound, size=(o, i))
            biases[t] = rng.uniform(-bound, bound, size=o)
        return Network(weights, biases, **kw)

    # -- long table form ---------------------------------------------------
    def to_rows(self) -> list[tuple]:
        rows, wid = [], 0
        for t in TENSORS:
            w, b = self.weights[t], self.biases[t]
            for o in range(w.shape[0]):
                for i in range(w.shape[1]):
                    rows.append((wid, self.version, f"{t}.weight", o, i, float(w[o, i])))
                    wid += 1
            for o in range(b.shape[0]):
                rows.append((wid, self.version, f"{t}.bias", o, None, float(b[o])))
                wid += 1
        return rows

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.to_rows(), WEIGHT_SCHEMA)


WEIGHT_SCHEMA = "weight_id bigint, model_version string, tensor string, out_idx bigint, in_idx bigint, value double"


def load_network(
    model_weights: DataFrame, feature_order: list[FeatureSlot], model_version: str | None = None, reg_weight: float = 1.0
) -> Network:
    """Gather one model version's parameter table (a fixed-size model, not data) into arrays."""
    rows = model_weights
    if model_version is not None:
        rows = rows.filter(F.col("model_version") == model_version)
    pdf = rows.select("tensor", "out_idx", "in_idx", "value").toPandas()
    if pdf.empty:
        raise ValueError(f"no weights for model version {model_version!r}")
    weights, biases = {}, {}
    inputs = len(feature_order) or None
    for t in TENSORS:
        w = pdf[pdf["tensor"] == f"{t}.weight"]
        b = pdf[pdf["tensor"] == f"{t}.bias"]
        rows = int(max(w["out_idx"].max(), b["out_idx"].max() if len(b) else -1)) + 1
        cols = int(w["in_idx"].max()) + 1
        if t == "trunk1" and inputs:
            cols = max(cols, inputs)
        elif t != "trunk1":
            cols = max(cols, weights[TENSORS[min(TENSORS.index(t), 2) - 1]].shape[0])
        # A weight row without an input index cannot be placed; its entry reads 0.
        placed = w[w["in_idx"].notna()]
        mat = np.zeros((rows, cols))
        mat[placed["out_idx"].astype(int).to_numpy(), placed["in_idx"].astype(int).to_numpy()] = placed["value"].to_numpy()
        vec = np.zeros(rows)
        vec[b["out_idx"].astype(int).to_numpy()] = b["value"].to_numpy()
        weights[t], biases[t] = mat, vec
    return Network(weights, biases, list(feature_order), reg_weight, model_version or "model")


# -- NumPy maths (runs inside tasks) --------------------------------------------
def _relu(x):
    """The activation, in place. NumPy compares with a row of zeros several times faster than with the number 0."""
    return np.maximum(x, np.zeros(x.shape[1]), out=x)


def _sigmoid(z):
    return 0.5 * (1.0 + np.tanh(0.5 * z))


def first_layer(net: Network, x: np.ndarray) -> np.ndarray:
    """The first layer's weighted sums, before its activation."""
    return x @ net.weights["trunk1"].T + net.biases["trunk1"]


def from_first_layer(net: Network, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """prob and log_days from the first layer's sums (no dropout), which are overwritten."""
    h2 = _relu(sums) @ net.weights["trunk2"].T
    h2 += net.biases["trunk2"]
    _relu(h2)
    z = h2 @ net.weights["prob_head"].T[:, 0] + net.biases["prob_head"][0]
    log_days = h2 @ net.weights["days_head"].T[:, 0] + net.biases["days_head"][0]
    return _sigmoid(z), log_days


def forward(net: Network, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """prob and log_days for a batch of input rows (no dropout)."""
    return from_first_layer(net, first_layer(net, x))


def days(prob: np.ndarray, log_days: np.ndarray) -> np.ndarray:
    """Predicted days, unclipped."""
    return np.expm1(prob * log_days)


def _active(sums: np.ndarray, rng) -> np.ndarray:
    """The factor of each unit: 0 where its activation or dropout silences it, else 1 over the share kept."""
    on = sums > 0
    if rng is None:
        return on
    on &= rng.random(sums.shape) >= DROPOUT
    return on * sums.dtype.type(1.0 / (1.0 - DROPOUT))


def loss_and_gradient(
    net: Network, x: np.ndarray, t: np.ndarray, y_log: np.ndarray, reg_weight: float, rng=None
) -> tuple[float, np.ndarray]:
    """Two-part loss of one batch and its gradient as a flat vector.

    Mean binary cross-entropy on any absence (from logits, logs bounded at
    -100) plus ``reg_weight`` times the mean absolute log-day error over the
    batch's positive rows (0 when it has none). Dropout applies when ``rng``
    is given. The work is done in the precision of ``x`` and the parameters.
    """
    W, B = net.weights, net.biases
    n, kind = x.shape[0], x.dtype
    # One array per layer, changed in place: what dropout or the activation sets to 0 passes no gradient.
    h1 = first_layer(net, x)
    m1 = _active(h1, rng)
    h1 *= m1
    h2 = h1 @ W["trunk2"].T + B["trunk2"]
    m2 = _active(h2, rng)
    h2 *= m2
    z = h2 @ W["prob_head"][0] + B["prob_head"][0]
    d = h2 @ W["days_head"][0] + B["days_head"][0]
    p = _sigmoid(z)
    log_p = np.maximum(-np.logaddexp(0.0, -z), -100.0)
    log_q = np.maximum(-np.logaddexp(0.0, z), -100.0)
    bce = -np.mean(t * log_p + (1 - t) * log_q)
    pos = t > 0
    n_pos = int(pos.sum())
    l1 = float(np.mean(np.abs(d[pos] - y_log[pos]))) if n_pos else 0.0
    loss = float(bce + reg_weight * l1)

    heads = np.zeros((n, 2), kind)  # gradients of z and d
    heads[:, 0] = (p - t) / n
    if n_pos:
        heads[pos, 1] = reg_weight * np.sign(d[pos] - y_log[pos]) / n_pos
    g = {}
    for k, name in enumerate(("prob_head", "days_head")):
        g[name] = (heads[:, k] @ h2)[None, :], heads[:, k].sum(keepdims=True)
    da2 = heads @ np.vstack([W["prob_head"], W["days_head"]])
    da2 *= m2
    g["trunk2"] = da2.T @ h1, da2.sum(axis=0)
    da1 = da2 @ W["trunk2"]
    da1 *= m1
    g["trunk1"] = da1.T @ x, da1.sum(axis=0)
    flat = np.concatenate([np.concatenate([g[k][0].ravel(), g[k][1].ravel()]) for k in TENSORS])
    return loss, flat


# -- scoring -------------------------------------------------------------------
SCORE_TYPE = "struct<prob double, log_days double>"


def network_scores(spark: SparkSession, net: Network, features_col: str = "features"):
    """A column function: struct(prob, log_days) for an array<double> feature column.

    The parameters travel once per executor as a broadcast; batches arrive
    through Arrow and are scored with matrix products in double precision.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(net)

    @pandas_udf(SCORE_TYPE)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for batch in batches:
            if len(batch) == 0:
                yield pd.DataFrame({"prob": [], "log_days": []})
                continue
            x = np.vstack(batch.to_numpy()).astype(np.float64)
            prob, log_days = forward(model, x)
            yield pd.DataFrame({"prob": prob, "log_days": log_days})

    return score(F.col(features_col))


def predict(spark: SparkSession, df: DataFrame, net: Network, features_col: str = "features") -> DataFrame:
    """Adds prob, log_days, score = prob * log_days and predicted_days = e^score - 1 (unclipped)."""
    scored = df.withColumn("_nn", network_scores(spark, net, features_col))
    return scored.select(
        *[c for c in df.columns],
        F.col("_nn.prob").alias("prob"),
        F.col("_nn.log_days").alias("log_days"),
    ).withColumn("score", F.col("prob") * F.col("log_days")).withColumn("predicted_days", F.expm1("score"))

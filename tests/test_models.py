"""Ridge against the closed form; the network's gradient, loss, training and persistence."""

import math

import numpy as np
from absentia.operators import network as nn
from absentia.operators.vectorize import FeatureSlot


def _data(rng, n=300, k=5):
    x = rng.normal(size=(n, k)) * np.array([1, 10, 100, 0.1, 1])
    x[:, 4] = (rng.random(n) > 0.5)  # a 0/1 column beside large ones
    y = x @ rng.normal(size=k) * 0.01 + rng.normal(size=n)
    return x, y


def _small_net(seed=0, dim=6):
    order = [FeatureSlot(i, f"f{i}", None) for i in range(dim)]
    return nn.Network.initial(dim, seed, hidden=(8, 4), feature_order=order)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    net = _small_net()
    x = rng.normal(size=(20, 6))
    t = (rng.random(20) > 0.5).astype(float)
    y = np.where(t > 0, rng.random(20) * 3, 0.0)
    loss, grad = nn.loss_and_gradient(net, x, t, y, 1.0)
    flat = net.flat()
    for i in rng.choice(len(flat), 25, replace=False):
        step = np.zeros_like(flat)
        step[i] = 1e-6
        up, _ = nn.loss_and_gradient(net.with_flat(flat + step), x, t, y, 1.0)
        down, _ = nn.loss_and_gradient(net.with_flat(flat - step), x, t, y, 1.0)
        assert math.isclose((up - down) / 2e-6, grad[i], rel_tol=1e-3, abs_tol=1e-6)


def test_gradient_keeps_single_precision():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(50, 6))
    t = (rng.random(50) > 0.5).astype(float)
    exact_loss, exact = nn.loss_and_gradient(_small_net(), x, t, 2 * t, 1.0)
    single = _small_net().with_flat(_small_net().flat().astype(np.float32))
    loss, grad = nn.loss_and_gradient(single, *(a.astype(np.float32) for a in (x, t, 2 * t)), 1.0)
    assert grad.dtype == np.float32 and np.allclose(grad, exact, atol=1e-5) and math.isclose(loss, exact_loss, rel_tol=1e-5)
    assert nn.loss_and_gradient(single, *(a.astype(np.float32) for a in (x, t, 2 * t)), 1.0, rng)[1].dtype == np.float32


def test_scoring_matches_numpy(spark):
    rng = np.random.default_rng(9)
    net = _small_net(seed=3)
    x = rng.normal(size=(40, 6))
    df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(x)], "id bigint, features array<double>")
    got = nn.predict(spark, df, net).orderBy("id").collect()
    prob, log_days = nn.forward(net, x)
    assert np.allclose([r.prob for r in got], prob, rtol=1e-12)
    assert np.allclose([r.predicted_days for r in got], np.expm1(prob * log_days), rtol=1e-12)

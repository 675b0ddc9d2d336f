"""The network's numpy core: size, gradients and determinism."""

from __future__ import annotations

import numpy as np

from flowtier.ml import netcore as nc


def test_parameter_count():
    assert nc.n_parameters(nc.init_params(84, 0)) == 210_052


def _loss(p, x, y, w):
    logits, _ = nc.forward({k: v.copy() for k, v in p.items()}, x, False)
    nll, wb, _ = nc.weighted_nll(logits, y, w)
    return (wb * nll).sum() / wb.sum()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    p = nc.init_params(12, 1)
    for i in range(3):
        p[f"rm{i}"] = rng.normal(size=p[f"rm{i}"].shape) * 0.1
        p[f"rv{i}"] = 1 + rng.random(p[f"rv{i}"].shape)
    x = rng.normal(size=(7, 12))
    y = rng.integers(0, 4, 7)
    w = np.array([0.5, 1.0, 2.0, 1.5])
    logits, cache = nc.forward({k: v.copy() for k, v in p.items()}, x, False)
    nll, wb, pr = nc.weighted_nll(logits, y, w)
    d = pr.copy()
    d[np.arange(7), y] -= 1
    d *= (wb / wb.sum())[:, None]
    g, dx = nc.backward(p, cache, d, False, want_input=True)
    eps = 1e-6
    for name, idx in [("W0", (2, 3)), ("b1", (4,)), ("g2", (5,)), ("W3", (6, 1)), ("be0", (8,))]:
        a = {k: v.copy() for k, v in p.items()}
        b = {k: v.copy() for k, v in p.items()}
        a[name][idx] += eps
        b[name][idx] -= eps
        num = (_loss(a, x, y, w) - _loss(b, x, y, w)) / (2 * eps)
        assert np.isclose(num, g[name][idx], rtol=1e-4, atol=1e-9)
    xa, xb = x.copy(), x.copy()
    xa[3, 5] += eps
    xb[3, 5] -= eps
    num = (_loss(p, xa, y, w) - _loss(p, xb, y, w)) / (2 * eps)
    assert np.isclose(num, dx[3, 5], rtol=1e-4, atol=1e-9)


def test_erf_accuracy():
    import math

    xs = np.linspace(-4, 4, 81)
    assert max(abs(nc.erf(xs) - np.array([math.erf(v) for v in xs]))) < 2e-7


def test_shard_epoch_is_deterministic():
    rng = np.random.default_rng(5)
    p = nc.init_params(6, 3)
    st = {"p": p, "m": {k: np.zeros_like(v) for k, v in p.items() if nc.trainable(k)},
          "v": {k: np.zeros_like(v) for k, v in p.items() if nc.trainable(k)}, "t": 0}
    x = rng.normal(size=(50, 6))
    y = rng.integers(0, 4, 50)
    w = np.ones(4)
    a = nc.train_shard(st, x, y, w, 16, 1e-3, 1e-5, 9)
    b = nc.train_shard(st, x, y, w, 16, 1e-3, 1e-5, 9)
    assert all(np.array_equal(a[0]["p"][k], b[0]["p"][k]) for k in p)
    assert a[1] == b[1]


def test_training_works_in_single_precision(monkeypatch):
    seen = []
    step = nc.adam_step
    monkeypatch.setattr(nc, "adam_step", lambda p, g, *rest: (seen.extend(a.dtype for a in g.values()), step(p, g, *rest)))
    p = nc.init_params(6, 3)
    zeros = {k: np.zeros_like(v) for k, v in p.items() if nc.trainable(k)}
    x = np.random.default_rng(5).normal(size=(40, 6))
    new, *_ = nc.train_shard({"p": p, "m": zeros, "v": zeros, "t": 0}, x, np.arange(40) % 4, np.ones(4), 16, 1e-3, 1e-5, 9)
    assert set(seen) == {np.dtype(np.float32)}
    assert all(a.dtype == np.float64 for part in ("p", "m", "v") for a in new[part].values())


def test_scoring_takes_a_bounded_number_of_rows_at_once(monkeypatch):
    sizes = []
    forward = nc.forward
    monkeypatch.setattr(nc, "forward", lambda p, x, train: (sizes.append(len(x)), forward(p, x, train))[1])
    p = nc.init_params(6, 3)
    x = np.random.default_rng(5).normal(size=(2500, 6))
    got = nc.probabilities(p, x)
    assert max(sizes) <= nc.ROWS_AT_ONCE and np.allclose(got, nc.softmax(forward(p, x, False)[0]), rtol=1e-9)

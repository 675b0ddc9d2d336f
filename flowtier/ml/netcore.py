"""Numpy core of the risk network: forward, backward and Adam.

Layers d → 512 → 256 → 128 → 4; each hidden layer is linear, batch norm,
GELU and dropout.  The loss is class-weighted cross-entropy (weighted mean
over the batch).  Adam adds weight decay to the gradient.  GELU uses the
exact Gaussian CDF.

Only this module runs inside Python workers; Spark shards the rows and
averages the shard results.
"""

from __future__ import annotations

import math

import numpy as np

HIDDEN = (512, 256, 128)
DROPOUT = (0.2, 0.2, 0.1)
N_CLASSES = 4
BN_EPS = 1e-5
BN_MOMENTUM = 0.1
ROWS_AT_ONCE = 1024  # rows in one forward pass when scoring; a layer's values then stay in the processor's cache
ADAM_B1, ADAM_B2, ADAM_EPS = 0.9, 0.999, 1e-8


# erf and its first derivative at points 1/256 apart; beyond 6 it is ±1 in double precision.
_POINTS = np.arange(-6 * 256, 6 * 256 + 1) / 256
_ERF = np.array([math.erf(c) for c in _POINTS])
_SLOPE = 2 / np.sqrt(np.pi) * np.exp(-_POINTS * _POINTS)


def erf(x: np.ndarray) -> np.ndarray:
    """The error function to double precision: a Taylor polynomial about the nearest known point."""
    x = np.clip(x, -6, 6)
    at = np.rint(x * 256).astype(np.int64) + 6 * 256
    c = _POINTS[at]
    d, c2 = x - c, c * c
    terms = 1 + d * (-c + d * ((2 * c2 - 1) / 3 + d * (c * (3 - 2 * c2) / 6 + d * (4 * c2 * c2 - 12 * c2 + 3) / 30)))
    return _ERF[at] + _SLOPE[at] * d * terms


def quick_gelu(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """GELU and its derivative from one exponential; used while training.

    The Gaussian CDF follows Abramowitz and Stegun's formula 7.1.26 (error below 1.5e-7).
    """
    bell = np.exp(-0.5 * x * x)
    t = 1.0 / (1.0 + 0.3275911 / math.sqrt(2.0) * np.abs(x))
    tail = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429)))) * bell * 0.5
    cdf = np.where(x < 0, tail, 1.0 - tail)
    return x * cdf, cdf + x * bell / math.sqrt(2.0 * math.pi)


def gelu(x):
    return 0.5 * x * (1.0 + erf(x / np.sqrt(2.0)))


def gelu_grad(x):
    cdf = 0.5 * (1.0 + erf(x / np.sqrt(2.0)))
    pdf = np.exp(-0.5 * x * x) / np.sqrt(2.0 * np.pi)
    return cdf + x * pdf


def init_params(d: int, seed: int) -> dict:
    """PyTorch-style uniform(±1/√fan_in) weights; BN γ = 1, β = 0."""
    rng = np.random.default_rng(seed)
    p = {}
    dims = (d,) + HIDDEN
    for i, (a, b) in enumerate(zip(dims[:-1], dims[1:])):
        lim = 1.0 / np.sqrt(a)
        p[f"W{i}"] = rng.uniform(-lim, lim, (a, b))
        p[f"b{i}"] = rng.uniform(-lim, lim, b)
        p[f"g{i}"] = np.ones(b)
        p[f"be{i}"] = np.zeros(b)
        p[f"rm{i}"] = np.zeros(b)  # running mean (a buffer, not trained)
        p[f"rv{i}"] = np.ones(b)  # running variance (a buffer, not trained)
    lim = 1.0 / np.sqrt(HIDDEN[-1])
    p["W3"] = rng.uniform(-lim, lim, (HIDDEN[-1], N_CLASSES))
    p["b3"] = rng.uniform(-lim, lim, N_CLASSES)
    return p


def trainable(name: str) -> bool:
    return not (name.startswith("rm") or name.startswith("rv"))


def n_parameters(p: dict) -> int:
    return int(sum(v.size for k, v in p.items() if trainable(k)))


def forward(p: dict, x: np.ndarray, train: bool, rng=None):
    """Logits and the cache needed for backward; updates BN buffers when training."""
    cache = []
    h = x
    for i in range(len(HIDDEN)):
        z = h @ p[f"W{i}"] + p[f"b{i}"]
        if train:
            mu = z.mean(0)
            var = z.var(0)
            n = z.shape[0]
            p[f"rm{i}"] = (1 - BN_MOMENTUM) * p[f"rm{i}"] + BN_MOMENTUM * mu
            p[f"rv{i}"] = (1 - BN_MOMENTUM) * p[f"rv{i}"] + BN_MOMENTUM * var * n / max(n - 1, 1)
        else:
            mu, var = p[f"rm{i}"], p[f"rv{i}"]
        inv = 1.0 / np.sqrt(var + BN_EPS)
        zh = (z - mu) * inv
        y = p[f"g{i}"] * zh + p[f"be{i}"]
        a, slope = quick_gelu(y) if train else (gelu(y), None)
        if train and DROPOUT[i] > 0:
            keep = (rng.random(a.shape, np.float32) >= DROPOUT[i]) * a.dtype.type(1.0 / (1.0 - DROPOUT[i]))
        else:
            keep = None
        out = a * keep if keep is not None else a
        cache.append((h, zh, inv, y, slope, keep))
        h = out
    logits = h @ p["W3"] + p["b3"]
    cache.append((h,))
    return logits, cache


def probabilities(p: dict, x: np.ndarray) -> np.ndarray:
    """Tier probabilities, worked out for ``ROWS_AT_ONCE`` rows at a time."""
    parts = [softmax(forward(p, x[i:i + ROWS_AT_ONCE], False)[0]) for i in range(0, len(x), ROWS_AT_ONCE)]
    return np.concatenate(parts)


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def weighted_nll(logits, y, w):
    """Per-row −ln p_true and the row weights."""
    pr = softmax(logits)
    nll = -np.log(np.maximum(pr[np.arange(len(y)), y], 1e-15))
    return nll, w[y], pr


def backward(p: dict, cache, dlogits: np.ndarray, train: bool, want_input: bool = False):
    """Gradients of all trainable parameters (and optionally of the input)."""
    g = {}
    (h3,) = cache[-1]
    g["W3"] = h3.T @ dlogits
    g["b3"] = dlogits.sum(0)
    dh = dlogits @ p["W3"].T
    for i in reversed(range(len(HIDDEN))):
        h, zh, inv, y, slope, keep = cache[i]
        if keep is not None:
            dh = dh * keep
        dy = dh * (slope if train else gelu_grad(y))
        g[f"g{i}"] = (dy * zh).sum(0)
        g[f"be{i}"] = dy.sum(0)
        dzh = dy * p[f"g{i}"]
        if train:
            n = dzh.shape[0]
            dz = inv / n * (n * dzh - dzh.sum(0) - zh * (dzh * zh).sum(0))
        else:
            dz = dzh * inv
        g[f"W{i}"] = h.T @ dz
        g[f"b{i}"] = dz.sum(0)
        if i > 0 or want_input:
            dh = dz @ p[f"W{i}"].T
    return g, (dh if want_input else None)


def adam_step(p: dict, g: dict, m: dict, v: dict, t: int, lr: float, wd: float) -> None:
    for k, gk in g.items():
        gk = gk + wd * p[k]
        m[k] = ADAM_B1 * m[k] + (1 - ADAM_B1) * gk
        v[k] = ADAM_B2 * v[k] + (1 - ADAM_B2) * gk * gk
        mh = m[k] / (1 - ADAM_B1 ** t)
        vh = v[k] / (1 - ADAM_B2 ** t)
        p[k] = p[k] - lr * mh / (np.sqrt(vh) + ADAM_EPS)


def train_shard(state: dict, x: np.ndarray, y: np.ndarray, class_w: np.ndarray,
                batch: int, lr: float, wd: float, seed: int):
    """One epoch of mini-batch Adam over one shard; returns the new state and sums.

    It works in single precision; the state is kept in double precision.
    """
    p, m, v = ({k: a.astype(np.float32) for k, a in state[part].items()} for part in ("p", "m", "v"))
    x, class_w = x.astype(np.float32), class_w.astype(np.float32)
    t = int(state["t"])
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(y))
    loss_sum = w_sum = 0.0
    correct = 0
    for s in range(0, len(order), batch):
        # Batch norm needs two rows, so a single last row joins the batch before it.
        idx = order[s:] if len(order) - (s + batch) == 1 else order[s:s + batch]
        if len(idx) < 2:
            continue
        xb, yb = x[idx], y[idx]
        logits, cache = forward(p, xb, True, rng)
        nll, wb, pr = weighted_nll(logits, yb, class_w)
        loss_sum += float((wb * nll).sum())
        w_sum += float(wb.sum())
        correct += int((pr.argmax(1) == yb).sum())
        d = pr.copy()
        d[np.arange(len(yb)), yb] -= 1.0
        d *= (wb / wb.sum())[:, None]
        grads, _ = backward(p, cache, d, True)
        t += 1
        adam_step(p, grads, m, v, t, lr, wd)
    p, m, v = ({k: a.astype(np.float64) for k, a in part.items()} for part in (p, m, v))
    return {"p": p, "m": m, "v": v, "t": t}, loss_sum, w_sum, correct


def evaluate(p: dict, x, y, class_w):
    logits, _ = forward(p, x, False)
    nll, wb, pr = weighted_nll(logits, y, class_w)
    return float((wb * nll).sum()), float(wb.sum()), int((pr.argmax(1) == y).sum())


def input_gradient(p: dict, x, class_w):
    """|∂ loss / ∂ x| per row, the loss weighted CE against the own prediction."""
    logits, cache = forward(p, x, False)
    pr = softmax(logits)
    yhat = pr.argmax(1)
    d = pr.copy()
    d[np.arange(len(yhat)), yhat] -= 1.0
    d *= class_w[yhat][:, None]
    _, dx = backward(p, cache, d, False, want_input=True)
    return np.abs(dx)

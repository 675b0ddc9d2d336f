"""Data-parallel training and scoring of the risk network on Spark.

Each epoch is one Spark job: the training rows, persisted and hashed into
shards of bounded size, are grouped by shard; every shard runs one epoch of
mini-batch Adam in a Python worker from the broadcast state, and the shard
states are averaged by row count (McMahan et al., 2017).  Validation is a
second job whose workers return only sums.  The driver holds the model
state and the stop and decay counters, never rows.

Rate decay halves the rate once the validation loss has failed to improve
relatively by 1e-4 for more than three epochs; early stopping ends training
after ``patience`` epochs without a strictly lower validation loss, and the
best weights are restored.
"""

from __future__ import annotations

import io
import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from flowtier.ml import netcore as nc
from flowtier.schema import SEED
from flowtier.session import ship_package


@dataclass(frozen=True)
class NetConfig:
    epochs: int = 50
    patience: int = 8
    batch_size: int = 1024
    lr: float = 1e-3
    weight_decay: float = 1e-5
    plateau_patience: int = 3
    plateau_factor: float = 0.5
    shard_rows: int = 200_000
    seed: int = SEED


@dataclass
class Network:
    params: dict
    class_weights: np.ndarray
    history: list = field(default_factory=list)
    best_epoch: int = 0
    best_val_loss: float = math.inf

    @property
    def n_parameters(self) -> int:
        return nc.n_parameters(self.params)


def _pack(obj) -> bytes:
    buf = io.BytesIO()
    flat = {}
    for part, d in obj.items():
        if isinstance(d, dict):
            for k, v in d.items():
                flat[f"{part}.{k}"] = v
        else:
            flat[part] = np.asarray(d)
    np.savez(buf, **flat)
    return buf.getvalue()


def _unpack(b: bytes) -> dict:
    z = np.load(io.BytesIO(b))
    out: dict = {}
    for k in z.files:
        if "." in k:
            part, name = k.split(".", 1)
            out.setdefault(part, {})[name] = z[k]
        else:
            out[k] = z[k]
    return out


def _matrix(col) -> np.ndarray:
    return np.stack(col.to_numpy()).astype(np.float64)


CHUNK = 8192  # doubles per averaged chunk of the flattened training state

_SHARD_OUT = T.StructType([
    T.StructField("chunk", T.IntegerType()), T.StructField("n", T.LongType()),
    T.StructField("values", T.ArrayType(T.DoubleType())), T.StructField("t", T.LongType()),
    T.StructField("loss", T.DoubleType()), T.StructField("wsum", T.DoubleType()),
    T.StructField("correct", T.LongType()),
])
_AVG_OUT = T.StructType([
    T.StructField("chunk", T.IntegerType()), T.StructField("n", T.LongType()),
    T.StructField("values", T.ArrayType(T.DoubleType())), T.StructField("t", T.LongType()),
    T.StructField("loss", T.DoubleType()), T.StructField("wsum", T.DoubleType()),
    T.StructField("correct", T.LongType()),
])


def _layout(state: dict) -> list[tuple[str, str, tuple]]:
    """Fixed order of the arrays in the flattened state."""
    out = []
    for part in ("p", "m", "v"):
        for k in sorted(state[part]):
            out.append((part, k, np.asarray(state[part][k]).shape))
    return out


def _flatten(state: dict, layout) -> np.ndarray:
    return np.concatenate([np.asarray(state[part][k], dtype=np.float64).ravel() for part, k, _ in layout])


def _unflatten(flat: np.ndarray, layout, t: int) -> dict:
    out = {"p": {}, "m": {}, "v": {}, "t": t}
    i = 0
    for part, k, shape in layout:
        size = int(np.prod(shape)) if shape else 1
        out[part][k] = flat[i:i + size].reshape(shape)
        i += size
    return out
_SUMS = T.StructType([
    T.StructField("loss", T.DoubleType()), T.StructField("wsum", T.DoubleType()),
    T.StructField("correct", T.LongType()), T.StructField("n", T.LongType()),
])


def fit(spark: SparkSession, train: DataFrame, val: DataFrame, class_weights: np.ndarray,
        cfg: NetConfig = NetConfig(), vec: str = "inputs", label: str = "risk_tier",
        key: str = "flow_key", start: dict | None = None, on_epoch=None) -> Network:
    """Train from ``train`` (vec, label, key) with validation rows ``val``.

    ``start`` resumes from a saved training state (see ``on_epoch``, called
    after every epoch with the state needed to resume).
    """
    ship_package(spark)
    n_train = train.count()
    shards = max(1, math.ceil(n_train / cfg.shard_rows))
    # Partitioned by shard once and cached, so the per-epoch grouping by
    # shard finds its distribution in place and needs no shuffle.
    rows = train.select(
        F.col(key).alias("k"), F.col(vec).alias("x"), F.col(label).cast("int").alias("y"),
        F.pmod(F.xxhash64(F.lit(cfg.seed), F.col(key)), F.lit(shards)).alias("_shard"),
    ).repartition(shards, "_shard").persist()
    n_val = val.count()
    # Validation tasks hold at most shard_rows rows each, and no more tasks than that needs.
    vrows = val.select(F.col(vec).alias("x"), F.col(label).cast("int").alias("y")).repartition(
        max(1, math.ceil(n_val / cfg.shard_rows))).persist()
    first = rows.first()
    if first is None:
        raise ValueError("no training rows")
    dim = len(first["x"])
    cw = np.asarray(class_weights, dtype=np.float64)
    if start is None:
        p = nc.init_params(dim, cfg.seed)
        state = {"p": p, "m": {k: np.zeros_like(v) for k, v in p.items() if nc.trainable(k)},
                 "v": {k: np.zeros_like(v) for k, v in p.items() if nc.trainable(k)}, "t": 0}
        ctl = {"lr": cfg.lr, "epoch": 0, "best": math.inf, "best_epoch": 0, "since": 0,
               "plateau_best": math.inf, "bad": 0, "history": [], "best_p": None}
    else:
        state, ctl = start["state"], start["ctl"]
    sc = spark.sparkContext
    layout = _layout(state)
    try:
        while ctl["epoch"] < cfg.epochs and ctl["since"] < cfg.patience:
            epoch = ctl["epoch"] + 1
            bstate = sc.broadcast(_pack(state))
            lr, bs, wd = ctl["lr"], cfg.batch_size, cfg.weight_decay
            seed = cfg.seed * 1000 + epoch

            run_shard = _shard_fn(bstate, cw, bs, lr, wd, seed, layout)
            # Shards return their state in chunks; Spark sums each chunk over
            # shards, so only the averaged state (model-sized) reaches here.
            parts = rows.groupBy("_shard").applyInPandas(run_shard, _SHARD_OUT)
            if shards > 1:
                parts = parts.groupBy("chunk").applyInPandas(_sum_chunks, _AVG_OUT)
            outs = parts.collect()  # one row per chunk: the model size, whatever the shard count
            outs = sorted(outs, key=lambda r: r["chunk"])
            total_n = outs[0]["n"]
            flat = np.concatenate([np.asarray(r["values"]) for r in outs]) / total_n
            state = _unflatten(flat, layout, int(outs[0]["t"]))
            train_loss = outs[0]["loss"] / max(outs[0]["wsum"], 1e-300)
            train_acc = outs[0]["correct"] / max(total_n, 1)
            bstate.unpersist()
            val_loss, val_acc = _validate(sc, vrows, state["p"], cw)
            ctl["history"].append((epoch, train_loss, val_loss, train_acc, val_acc))
            ctl["epoch"] = epoch
            if val_loss < ctl["best"]:
                ctl.update(best=val_loss, best_epoch=epoch, since=0,
                           best_p={k: v.copy() for k, v in state["p"].items()})
            else:
                ctl["since"] += 1
            if val_loss < ctl["plateau_best"] * (1 - 1e-4):
                ctl["plateau_best"], ctl["bad"] = val_loss, 0
            else:
                ctl["bad"] += 1
                if ctl["bad"] > cfg.plateau_patience:
                    ctl["lr"] *= cfg.plateau_factor
                    ctl["bad"] = 0
            if on_epoch is not None:
                on_epoch({"state": state, "ctl": ctl})
    finally:
        rows.unpersist()
        vrows.unpersist()
    best = ctl["best_p"] if ctl["best_p"] is not None else state["p"]
    return Network(params=best, class_weights=cw, history=list(ctl["history"]),
                   best_epoch=ctl["best_epoch"], best_val_loss=ctl["best"])


def _shard_fn(bstate, cw, bs, lr, wd, seed, layout):
    """The per-shard epoch function (a closure: grouped-map UDFs take one argument).

    It returns the shard's new state multiplied by its row count, cut into
    chunks of CHUNK doubles, so the average is a per-chunk sum.
    """

    def run_shard(pdf: pd.DataFrame) -> pd.DataFrame:
        st = _unpack(bstate.value)
        # Key order first, so the seeded shuffle does not depend on partitioning.
        pdf = pdf.sort_values("k", kind="stable").reset_index(drop=True)
        shard = int(pdf["_shard"].iloc[0])
        new, loss, wsum, correct = nc.train_shard(
            st, _matrix(pdf["x"]), pdf["y"].to_numpy(), cw, bs, lr, wd, seed + shard)
        n = len(pdf)
        flat = _flatten(new, layout) * n
        rows = []
        for c, s in enumerate(range(0, len(flat), CHUNK)):
            rows.append((c, n, flat[s:s + CHUNK], int(new["t"]), loss, wsum, correct))
        return pd.DataFrame(rows, columns=["chunk", "n", "values", "t", "loss", "wsum", "correct"])

    return run_shard


def _sum_chunks(pdf: pd.DataFrame) -> pd.DataFrame:
    """Sum one chunk over all shards (row-weighted states, counts, loss sums)."""
    total = np.sum(np.stack(pdf["values"].to_numpy()), axis=0)
    return pd.DataFrame([(
        int(pdf["chunk"].iloc[0]), int(pdf["n"].sum()), total, int(pdf["t"].max()),
        float(pdf["loss"].sum()), float(pdf["wsum"].sum()), int(pdf["correct"].sum()),
    )], columns=["chunk", "n", "values", "t", "loss", "wsum", "correct"])


def _validate(sc, vrows: DataFrame, params: dict, cw: np.ndarray) -> tuple[float, float]:
    bp = sc.broadcast(_pack({"p": params}))

    def run(batches, _b=bp):
        p = _unpack(_b.value)["p"]
        for pdf in batches:
            if len(pdf) == 0:
                continue
            loss, wsum, correct = nc.evaluate(p, _matrix(pdf["x"]), pdf["y"].to_numpy(), cw)
            yield pd.DataFrame([(loss, wsum, correct, len(pdf))], columns=["loss", "wsum", "correct", "n"])

    s = vrows.mapInPandas(run, _SUMS).agg(
        F.sum("loss").alias("loss"), F.sum("wsum").alias("wsum"),
        F.sum("correct").alias("correct"), F.sum("n").alias("n"),
    ).first()
    bp.unpersist()
    if not s["n"]:
        return math.nan, math.nan
    return s["loss"] / s["wsum"], s["correct"] / s["n"]


def predict_proba(net: Network, df: DataFrame, vec_col: str) -> DataFrame:
    """Add ``probability``: softmax of the network's outputs in eval mode."""
    spark = df.sparkSession
    ship_package(spark)
    bp = spark.sparkContext.broadcast(_pack({"p": net.params}))
    schema = T.StructType(df.schema.fields + [T.StructField("probability", T.ArrayType(T.DoubleType()))])

    def run(batches, _b=bp):
        p = _unpack(_b.value)["p"]
        for pdf in batches:
            if len(pdf) == 0:
                yield pdf.assign(probability=[])
                continue
            yield pdf.assign(probability=list(nc.probabilities(p, _matrix(pdf[vec_col]))))

    return df.mapInPandas(run, schema)


def gradient_importance(net: Network, df: DataFrame, vec_col: str, names: list[str]) -> DataFrame:
    """Mean |∂loss/∂input| per feature over all rows, normalised to sum to one.

    Workers return one vector of sums per batch; Spark adds them up.
    """
    spark = df.sparkSession
    ship_package(spark)
    bp = spark.sparkContext.broadcast(_pack({"p": net.params}))
    cw = net.class_weights
    d = len(names)
    schema = "pos int, s double, n long"

    def run(batches, _b=bp):
        p = _unpack(_b.value)["p"]
        for pdf in batches:
            if len(pdf) == 0:
                continue
            g = nc.input_gradient(p, _matrix(pdf[vec_col]), cw).sum(0)
            yield pd.DataFrame({"pos": np.arange(d, dtype=np.int32), "s": g, "n": len(pdf)})

    sums = df.select(vec_col).mapInPandas(run, schema).groupBy("pos").agg(
        F.sum("s").alias("s"), F.sum("n").alias("n")
    )
    mean = sums.withColumn("m", F.col("s") / F.col("n"))
    total = F.sum("m").over(Window.partitionBy(F.lit(0)))  # 84 rows, one per feature
    lookup = F.array(*[F.lit(n) for n in names])
    return mean.select(
        F.element_at(lookup, F.col("pos") + 1).alias("feature"),
        F.when(total == 0, F.lit(0.0)).otherwise(F.col("m") / total).alias("importance"),
    )


def save_weights(spark: SparkSession, net: Network, path: str) -> None:
    rows = [(k, list(np.asarray(v).shape), np.asarray(v, dtype=np.float64).ravel().tolist())
            for k, v in net.params.items()]
    rows.append(("class_weights", [len(net.class_weights)], [float(x) for x in net.class_weights]))
    spark.createDataFrame(rows, "name string, shape array<int>, values array<double>").coalesce(1).write.mode(
        "overwrite").parquet(path)


def load_weights(spark: SparkSession, path: str) -> Network:
    rows = spark.read.parquet(path).collect()  # one row per weight tensor: bounded
    params = {r["name"]: np.asarray(r["values"], dtype=np.float64).reshape(r["shape"]) for r in rows}
    cw = params.pop("class_weights")
    return Network(params=params, class_weights=cw)


def save_training_state(spark: SparkSession, snapshot: dict, path: str) -> None:
    """Store the resumable training state (weights, optimiser, counters) after an epoch.

    Each epoch writes its own folder, so a crash while writing never
    damages the last complete state.
    """
    import pickle

    epoch = int(snapshot["ctl"]["epoch"])
    blob = pickle.dumps(snapshot, protocol=pickle.HIGHEST_PROTOCOL)
    spark.createDataFrame([(epoch, bytearray(blob))], "epoch int, state binary").coalesce(1).write.mode(
        "overwrite").parquet(f"{path}/epoch={epoch:05d}")


def load_training_state(spark: SparkSession, path: str) -> dict | None:
    """The state after the last completed epoch, or None when there is none."""
    import pickle

    from flowtier.sources.reports import _exists

    if not _exists(spark, path):
        return None
    row = spark.read.parquet(path).orderBy(F.desc("epoch")).select("state").first()
    return None if row is None else pickle.loads(bytes(row["state"]))

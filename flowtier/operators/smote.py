"""SMOTE oversampling of minority tiers (Chawla et al., 2002) on Spark.

Every tier smaller than the largest grows to the largest tier's size.  A
synthetic row is x + u·(z − x): x an original of the tier, z one of x's k
nearest other originals of the same tier (Euclidean), u uniform in [0, 1).
All draws come from seeded hashes of the row key, so results do not depend
on partitioning or on which executor runs a task.

Neighbour search
----------------
*Exact* search splits each tier into hash blocks of about ``block_rows`` rows
and pairs every block with every block of its tier.  A task reads its blocks
from a stored table and keeps only each row's k nearest so far, so neither
its memory nor what is shuffled grows with the number of pairs.  The largest
tier needs no neighbours and is skipped.

*Approximate* search, for tiers too large for exact search, orders rows by
their projection on a few seeded random directions, cuts each order into
windows of ``window_rows`` consecutive rows (by a gap-free ordinal, so a
run of identical vectors is split like any other) and searches exactly
inside each window; a row's candidates are the union over directions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowtier.operators.identity import with_ordinal
from flowtier.schema import SEED
from flowtier.session import materialize, ship_package

_CAND = T.StructType([
    T.StructField("_g", T.StringType()),
    T.StructField("_q", T.LongType()),
    T.StructField("_r", T.LongType()),
    T.StructField("_d", T.DoubleType()),
])
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
QUERIES_AT_ONCE = 256  # rows whose distances to a whole block are held at a time
PAIRS_AT_ONCE = 50_000  # pairs whose differences are held at a time


def _packed(rows: DataFrame) -> DataFrame:
    """One row per group and block: its keys, and its vectors one after another."""
    return rows.groupBy("_g", "_b").agg(
        F.collect_list("_k").alias("_keys"), F.flatten(F.collect_list(F.col("_v").cast("array<double>"))).alias("_vecs"))


def _unpacked(keys: pa.Scalar, vecs: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    k = keys.values.to_numpy(zero_copy_only=False)
    return k, vecs.values.to_numpy(zero_copy_only=False).reshape(len(k), -1)


class _Nearest:
    """The k nearest rows found so far for each row of one block, as (row, distance, key) in that order."""

    def __init__(self, keys: np.ndarray, vectors: np.ndarray, k: int):
        self.keys, self.x, self.k = keys, vectors, k
        self.row, self.d, self.key = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)
        self.worst = np.full(len(keys), np.inf)  # the k-th distance, squared

    def meet(self, keys: np.ndarray, vectors: np.ndarray) -> None:
        """Take up the rows of another block, or of the same one.

        Squares and products give every distance but for a known rounding
        error.  Pairs that may be among the nearest are then measured by
        their differences, which are exact enough to tell near ties apart.
        """
        error = 4 * (vectors.shape[1] + 4) * np.finfo(float).eps
        sizes = np.einsum("ij,ij->i", vectors, vectors)
        for start in range(0, len(self.x), QUERIES_AT_ONCE):
            x = self.x[start:start + QUERIES_AT_ONCE]
            own = np.einsum("ij,ij->i", x, x)
            least = x @ vectors.T
            least *= -2
            least += sizes * (1 - error)
            limit = self.worst[start:start + QUERIES_AT_ONCE].copy()
            if np.isinf(limit).any() and len(keys) > self.k:
                # One more than k, since a row may meet itself.
                most = np.partition(least + 2 * error * sizes, self.k, axis=1)[:, self.k] + own * (1 + error)
                limit = np.fmin(limit, most)
            rows, others = np.nonzero(least <= (limit * (1 + error) - own * (1 - error))[:, None])
            for i in range(0, len(rows), PAIRS_AT_ONCE):
                self._add(start + rows[i:i + PAIRS_AT_ONCE], others[i:i + PAIRS_AT_ONCE], keys, vectors)

    def _add(self, rows: np.ndarray, others: np.ndarray, keys: np.ndarray, vectors: np.ndarray) -> None:
        apart = self.x[rows] - vectors[others]
        d = np.sqrt(np.einsum("ij,ij->i", apart, apart))
        valid = np.isfinite(d) & (self.keys[rows] != keys[others])
        row, d, key = (np.concatenate(both) for both in (
            (self.row, rows[valid]), (self.d, d[valid]), (self.key, keys[others[valid]])))
        order = np.lexsort((key, d, row))  # ties by key, so that they resolve the same way everywhere
        row, d, key = row[order], d[order], key[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        keep = place < self.k
        self.row, self.d, self.key = row[keep], d[keep], key[keep]
        full = place[keep] == self.k - 1
        self.worst[self.row[full]] = self.d[full] ** 2

    def table(self, group: str) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([group] * len(self.row), pa.string()), pa.array(self.keys[self.row]), pa.array(self.key), pa.array(self.d)],
            names=_CAND.names)


def _search(k: int):
    """Nearest rows from pairs of blocks; pairs with the same first block follow each other."""

    def run(batches):
        nearest, at = None, None
        for batch in batches:
            columns = {c: batch.column(c) for c in batch.schema.names}
            for i in range(batch.num_rows):
                block = (columns["_g"][i].as_py(), columns["_b"][i].as_py())
                if block != at:
                    if nearest is not None:
                        yield nearest.table(at[0])
                    nearest, at = _Nearest(*_unpacked(columns["_qk"][i], columns["_qv"][i]), k), block
                nearest.meet(*_unpacked(columns["_rk"][i], columns["_rv"][i]))
        if nearest is not None:
            yield nearest.table(at[0])

    return run


def _met(pairs: DataFrame, k: int) -> DataFrame:
    """The nearest rows from pairs of blocks, stored.  Python workers get a few pairs at a time, as each holds two blocks."""
    spark = pairs.sparkSession
    ship_package(spark)
    before = spark.conf.get(ARROW_ROWS)
    spark.conf.set(ARROW_ROWS, "8")
    try:
        return materialize(pairs.mapInArrow(_search(k), _CAND), "near_rows")
    finally:
        spark.conf.set(ARROW_ROWS, before)


def _best(cand: DataFrame, k: int) -> DataFrame:
    """Per query row: its k nearest candidates as array<struct<_d, _r>>."""
    return cand.groupBy("_g", "_q").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("_d", "_r"))), 1, k).alias("neighbors")
    )


def exact_neighbors(
    df: DataFrame, group: str, key: str, vec: str, k: int = 3, block_rows: int = 4096
) -> DataFrame:
    """Exact k nearest same-group neighbours: (group, key, neighbors).

    ``neighbors`` holds up to k structs (_d distance, _r neighbour key),
    nearest first, ties broken by key.
    """
    base = df.select(F.col(group).cast("string").alias("_g"), F.col(key).alias("_k"), F.col(vec).alias("_v"))
    sizes = base.groupBy("_g").agg(F.ceil(F.count(F.lit(1)) / F.lit(block_rows)).alias("_nb"))
    blocked = base.join(F.broadcast(sizes), "_g").withColumn(  # one row per group
        "_b", F.pmod(F.xxhash64(F.lit(SEED), F.col("_k")), F.col("_nb"))
    )
    blocks = materialize(_packed(blocked), "neighbour_blocks")
    others = blocks.select(F.col("_g").alias("_g2"), F.col("_keys").alias("_rk"), F.col("_vecs").alias("_rv"))
    # Every task reads the blocks it pairs from the stored table, so no copy of them is shuffled.
    pairs = blocks.withColumnsRenamed({"_keys": "_qk", "_vecs": "_qv"}).join(
        others.hint("shuffle_replicate_nl"), F.col("_g") == F.col("_g2")).drop("_g2")
    return _best(_met(pairs, k), k)


def approx_neighbors(
    df: DataFrame, group: str, key: str, vec: str, k: int = 3,
    directions: int = 6, window_rows: int = 1024, seed: int = SEED,
) -> DataFrame:
    """Approximate k nearest same-group neighbours: (group, key, neighbors).

    Candidates come from windows of consecutive rows along random
    projections; distances inside each window are exact.
    """
    base = df.select(F.col(group).cast("string").alias("_g"), F.col(key).alias("_k"), F.col(vec).alias("_v"))
    dim = len(base.select("_v").first()["_v"])
    rng = np.random.default_rng(seed)
    found = []
    for d in range(directions):
        a = rng.standard_normal(dim)
        a /= np.linalg.norm(a)
        coef = F.array(*[F.lit(float(x)) for x in a])
        proj = F.aggregate(
            F.zip_with("_v", coef, lambda x, c: x * c), F.lit(0.0), lambda acc, y: acc + y
        )
        p = base.select("_g", "_k", proj.alias("_p"))
        ordered = with_ordinal(p, ["_g", "_p", "_k"], name="_o")
        windows = ordered.select("_g", "_k", F.floor(F.col("_o") / window_rows).alias("_b"))
        blocks = _packed(windows.join(base.hint("merge"), ["_g", "_k"]))
        same = blocks.select("_g", "_b", *(F.col(c).alias(a) for c, a in (
            ("_keys", "_qk"), ("_vecs", "_qv"), ("_keys", "_rk"), ("_vecs", "_rv"))))
        found.append(_met(same, k))
    cand = found[0]
    for c in found[1:]:
        cand = cand.unionByName(c)
    return _best(cand.distinct(), k)


def oversample(
    df: DataFrame, group: str, key: str, vec: str, k: int = 3, seed: int = SEED,
    method: str = "exact", keyed: bool = False, **search,
) -> DataFrame:
    """Originals plus synthetic rows so each group matches the largest.

    Output columns: ``key`` (null for synthetic rows), ``group``, ``vec``
    and ``synthetic``.  With ``keyed``, synthetic rows have negative keys
    instead, unique and the same in every run.  ``method`` is ``exact`` or
    ``approx``, the neighbour search to use.
    Synthetic rows are spread evenly over a group's originals: with need
    m and n originals, each original seeds ⌊m/n⌋ rows and the first m mod n
    (in seeded hash order) one more.
    """
    everything = df.select(F.col(key).alias("_k"), F.col(group).alias("_grp"), F.col(vec).alias("_v"))
    # Rows without a vector stay as originals but cannot seed or be a neighbour.
    orig = everything.filter(F.col("_v").isNotNull())
    counts = everything.groupBy("_grp").agg(
        F.count(F.lit(1)).alias("_all"), F.count("_v").alias("_n")
    )
    crow = counts.collect()  # one row per group: a bounded table
    originals = df.select(key, group, vec, F.lit(False).alias("synthetic"))
    target = max((r["_all"] for r in crow), default=0)
    needy = [r["_grp"] for r in crow if r["_all"] < target and r["_n"] > 0]
    if not needy:
        return originals
    minority = orig.filter(F.col("_grp").isin(needy))

    find = exact_neighbors if method == "exact" else approx_neighbors
    nb = find(minority, "_grp", "_k", "_v", k, **search)

    # Rank originals inside each group by a seeded hash, gap-free.
    ranked = with_ordinal(
        minority.select("_grp", "_k", F.xxhash64(F.lit(seed), F.col("_k")).alias("_h")),
        ["_grp", "_h", "_k"], name="_o",
    )
    first = ranked.groupBy("_grp").agg(F.min("_o").alias("_o0"))
    need = counts.withColumn("_m", F.lit(target) - F.col("_all")).select("_grp", "_n", "_m")
    ranked = ranked.join(first, "_grp").join(need, "_grp").withColumn(
        "_rank", F.col("_o") - F.col("_o0")
    )
    copies = (F.floor(F.col("_m") / F.col("_n")) + (F.col("_rank") < F.col("_m") % F.col("_n")).cast("long"))
    # A row meets each of its neighbours once; its copies are made after that, so that no vector is shuffled per copy.
    near = F.coalesce(F.transform("neighbors", lambda n: n["_r"]), F.array().cast("array<bigint>"))
    seeds = ranked.withColumn("_c", copies).filter(F.col("_c") > 0).join(
        nb.select(F.col("_q").alias("_k"), "neighbors"), "_k", "left"
    ).withColumn("_near", F.when(F.size(near) > 0, near).otherwise(F.array(F.col("_k").cast("bigint"))))
    seeds = seeds.select("_grp", "_k", "_n", "_rank", "_c", F.size("_near").alias("_of"), F.posexplode("_near").alias("_at", "_z"))
    # Spark takes an array for as small as one value; without the hint it might broadcast all vectors.
    xv = orig.select(F.col("_k").alias("_xk"), F.col("_v").alias("_xv")).hint("merge")
    zv = orig.select(F.col("_k").alias("_zk"), F.col("_v").alias("_zv")).hint("merge")
    met = seeds.join(xv, F.col("_k") == F.col("_xk")).join(zv, F.col("_z") == F.col("_zk"))
    picked = F.filter(F.sequence(F.lit(0), F.col("_c") - 1), lambda j: F.pmod(
        F.xxhash64(F.lit(seed), F.col("_k"), j, F.lit("z")), F.col("_of")) == F.col("_at"))
    mant = F.col("_uh").bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)
    syn = met.withColumn("_j", F.explode(picked)).withColumn(
        "_uh", F.xxhash64(F.lit(seed), F.col("_k"), F.col("_j"), F.lit("u"))
    ).withColumn("_u", mant).withColumn(
        # Copy j of the row ranked r is the group's synthetic row number j·n + r.
        "_no", F.col("_j") * F.col("_n") + F.col("_rank"))
    syn_vec = F.zip_with("_xv", "_zv", lambda a, b: a + F.col("_u") * (b - a))
    vec_type = T.ArrayType(df.schema[vec].dataType.elementType)
    number = -1 - (F.col("_no") * len(needy) + F.array_position(F.array(*map(F.lit, sorted(needy))), F.col("_grp")) - 1)
    synthetic = syn.select(
        (number if keyed else F.lit(None)).cast(df.schema[key].dataType).alias(key),
        F.col("_grp").alias(group),
        syn_vec.cast(vec_type).alias(vec),
        F.lit(True).alias("synthetic"),
    )
    return originals.unionByName(synthetic)

"""Exact top-k inner products by reading sorted lists.

Each dimension is a list of the vectors sorted by their value there.  A query
reads all lists from the end that adds most to its score.  What it hasn't read
of a vector lies beyond the last value read, which bounds the vector's score
from both sides; reading stops once no other vector can reach the top k.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtier.session import materialize, ship_package

DEPTHS = (0.1, 0.4)  # shares of each list after which the bounds are looked at
QUERIES_AT_ONCE = 128


def top_k(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per query, positions and scores of its k best vectors by score, then position.

    ``own`` is the position of the query itself among the vectors, or -1.
    """
    n = len(vectors)
    plus, minus = np.maximum(queries, 0), np.minimum(queries, 0)
    both = np.hstack([plus, minus])
    ascending = np.sort(vectors, axis=0)
    left, rows = np.arange(n), np.arange(len(queries))
    for depth in DEPTHS:
        if len(left) <= k + 1:
            break
        read = max(1, int(depth * n))
        x, high, low = vectors[left], ascending[n - read], ascending[read - 1]
        # Values read are known; others lie between the last one read and the list's other end.
        upper = both @ np.hstack([np.maximum(x, high), np.minimum(x, low)]).T
        lower = both @ np.hstack([np.where(x >= high, x, ascending[0]), np.where(x <= low, x, ascending[-1])]).T
        place = np.searchsorted(left, own)
        inside = (own >= 0) & (left[np.minimum(place, len(left) - 1)] == own)
        lower[rows[inside], place[inside]] = -np.inf
        reached = np.partition(lower, len(left) - k, axis=1)[:, len(left) - k]
        left = left[(upper >= reached[:, None]).any(0)]
    scores = queries @ vectors[left].T
    place = np.searchsorted(left, own)
    inside = (own >= 0) & (place < len(left))
    inside[inside] = left[place[inside]] == own[inside]
    scores[rows[inside], place[inside]] = -np.inf
    if len(left) > k:
        enough = np.partition(scores, len(left) - k, axis=1)[:, len(left) - k]
    else:
        enough = np.full(len(queries), -np.finfo(float).max)
    found = []
    for score, least in zip(scores, enough):
        at = np.flatnonzero(score >= max(least, -np.finfo(float).max))
        at = at[np.argsort(-score[at], kind="stable")[:k]]
        found.append((left[at], score[at]))
    return found


def _search(k: int):
    """Top k of one block of queries among one block of vectors."""

    def run(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        vectors = vectors.sort_values("vec_id")
        ids = vectors["vec_id"].to_numpy()
        out = []
        if len(queries) and len(ids):
            x = np.array(vectors["vector"].tolist(), float)
            for i in range(0, len(queries), QUERIES_AT_ONCE):
                part = queries.iloc[i:i + QUERIES_AT_ONCE]
                own = np.searchsorted(ids, part["vec_id"])
                own = np.where(ids[np.minimum(own, len(ids) - 1)] == part["vec_id"], own, -1)
                found = top_k(np.array(part["vector"].tolist(), float), x, own, k)
                for query, (at, score) in zip(part["vec_id"], found):
                    out.append(pd.DataFrame({"query_id": query, "vec_id": ids[at], "score": score.astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    return run


def search(vectors: DataFrame, is_query: Column, k: int = 20, block: int = 16_384, query_block: int = 4_096) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's k best vectors.

    ``vectors`` has vec_id and ``vector``, whole numbers; shorter vectors count as
    ending in zeros.  Rows for which ``is_query`` holds are the queries.  A
    query's own row is no candidate.  Ties go to the smaller vec_id.  Rows with
    the same vec_id count once.  Scores are exact up to 2**53.  Queries and
    vectors meet block by block.
    """
    ship_package(vectors.sparkSession)
    vectors = materialize(vectors.select("vec_id", "vector").dropDuplicates(["vec_id"]), "vectors")
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    missing = F.array_repeat(F.lit(0).cast("long"), F.lit(longest) - F.size("vector"))
    vectors = vectors.withColumn("vector", F.concat("vector", missing))
    queries = vectors.filter(is_query)
    blocks, query_blocks = (max(1, -(-df.count() // size)) for df, size in ((vectors, block), (queries, query_block)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("vec_id", "vector", dealt(query_blocks).alias("q"), every(blocks).alias("v"))
    right = vectors.select("vec_id", "vector", dealt(blocks).alias("v"), every(query_blocks).alias("q"))
    found = left.groupBy("q", "v").cogroup(right.groupBy("q", "v")).applyInPandas(
        _search(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every 20th embedding among all others.

    Components are rounded down to 64ths.  Vectors that are null or have a null
    or non-finite component take no part.
    """
    value = lambda x: x.cast("double")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(value(x)) & (F.abs(value(x)) < float("inf")))
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").filter(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(value(x) * 64)).alias("vector"))
    return search(vectors, F.col("vec_id") % 20 == 0)

"""Removal of runs of lines that occurred before.

Line hashes are winnowed: the lowest hash of each window of lines is its
fingerprint, so any run as long as a window shares one with its repeats.
Windows have a fixed number of lines, or fewer lines with many words.
Only places of fingerprints that occur again are looked at more closely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtier.llm.texts import WORD, documents, put_back, set_aside
from flowtier.session import materialize


def repeated_runs(docs: DataFrame, min_lines: int = 3, long_words: int = 50) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` of runs of lines that occurred before.

    Lines count from 0, ``end`` is exclusive.  A run is made of passages that
    stand earlier: in a document with a smaller doc_id (null is smallest), or
    before in the same one.  A passage is ``min_lines`` lines with a word in a
    row, or fewer with over ``long_words`` words.  Lines without a word are
    passed over.
    """
    split = F.transform(F.split("text", "\n"), lambda line, at: F.struct(
        F.when(line.rlike(WORD), F.xxhash64(line)).alias("hash"), F.regexp_count(line, F.lit(WORD)).alias("words"), at.alias("at")))
    lines = materialize(docs.select("doc_id", F.filter(split, lambda x: x["hash"].isNotNull()).alias("lines")).filter(
        F.size("lines") > 0), "lines")

    def window(i: Column, n: int) -> Column:
        inside = [F.get("lines", i + k) for k in range(n)]
        hashes = [x["hash"] for x in inside]
        enough = F.lit(True) if n == min_lines else sum(x["words"] for x in inside) > long_words
        return F.when(inside[-1].isNotNull() & enough, F.struct(
            (F.least(*hashes) if n > 1 else hashes[0]).alias("fingerprint"), F.xxhash64(*hashes).alias("hash"),
            inside[0]["at"].alias("start"), (inside[-1]["at"] + 1).alias("end")))

    windows = lines.select("doc_id", F.inline(F.array_compact(F.flatten(F.transform(
        "lines", lambda _, i: F.array(*[window(i, n) for n in range(1, min_lines + 1)]))))))
    again = windows.groupBy("fingerprint").agg(F.count("*").alias("n")).filter("n > 1").select("fingerprint")
    # Every window that covers a shared fingerprint is compared with its first
    # place, which extends the match both ways; overlapping matches make a run.
    matched = materialize(windows.join(again, "fingerprint"), "line_matches")
    first = matched.groupBy("hash").agg(
        F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    later = matched.join(first, "hash").filter(F.struct("doc_id", "start") > F.col("first")).select(
        "doc_id", "start", "end").distinct()
    by_place = Window.partitionBy("doc_id").orderBy("start")
    before = F.max("end").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") > before, F.lit(True))
    return later.withColumn("begins", begins).withColumn("run", F.count_if("begins").over(by_place)).groupBy(
        "doc_id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("run")


def remove_repeated_runs(docs: DataFrame, min_lines: int = 3, long_words: int = 50) -> DataFrame:
    """``docs`` with ``text`` freed of runs of lines that occurred before, and
    ``n_lines`` and ``n_removed_lines``, its lines before and those removed.

    The first occurrence stays.  A null text stays null and has no lines.
    Rows with the same doc_id are one document, so a copy under the same
    doc_id isn't removed.  Columns of ``docs`` with the counts' names are
    replaced.
    """
    runs = repeated_runs(docs, min_lines, long_words).groupBy(F.col("doc_id").alias("run_id")).agg(
        F.collect_list(F.struct("start", "end")).alias("runs_"))
    joined = docs.drop("n_lines", "n_removed_lines").join(
        runs, F.col("doc_id").eqNullSafe(F.col("run_id")), "left").drop("run_id")
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.exists("runs_", lambda r: (i >= r["start"]) & (i < r["end"])))
    removed = F.coalesce(F.aggregate("runs_", F.lit(0), lambda n, r: n + r["end"] - r["start"]), F.lit(0))
    return joined.withColumns({
        "n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.regexp_count("text", F.lit("\n")) + 1).cast("long"),
        "n_removed_lines": removed.cast("long"),
        "text": F.when(F.col("runs_").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")),
    }).drop("runs_")


def drop_repeated_lines(docs: DataFrame, min_lines: int = 3, long_words: int = 50) -> DataFrame:
    """``docs`` without repeated runs of lines; documents emptied by that go.

    All other columns of ``docs`` stay as they are.
    """
    return put_back(remove_repeated_runs(set_aside(docs, "doc_id", "text"), min_lines, long_words).filter(
        (F.col("n_removed_lines") == 0) | F.col("text").rlike(WORD)), docs.columns)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' texts without repeated runs of lines."""
    return remove_repeated_runs(documents(spark, folder).select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_removed_lines", "text")

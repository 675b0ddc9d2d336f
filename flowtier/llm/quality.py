"""Rule-based quality filter with line frequencies across documents.

Lines that stand in many documents of one host (menus, notices, footers) are
removed, and documents left with little else are rejected.  Everything is a
DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtier.llm.texts import WORD, documents, put_back, set_aside
from flowtier.session import materialize

WINDOW = 8  # words
SPACE = r"[\x20\x09-\x0D]+"


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows whose hash occurs more than once in ``windows``."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    again = F.transform(F.array(placed), lambda s: F.filter(
        s, lambda x, k: F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))
        | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))))[0]
    starts = F.sort_array(F.transform(again, lambda x: x["i"]))
    return F.transform(F.array(starts), lambda s: F.aggregate(
        F.transform(s, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(at - F.get(s, k - 1), F.lit(WINDOW)))),
        F.lit(0), lambda total, n: total + n))[0]


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with its text's counts of words, their characters, symbols,
    repeated lines and words in repeated 8-word windows.

    A null or empty text counts 0 everywhere.  Columns of ``docs`` that have a
    count's name are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    split = docs.withColumns({
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0].cast("long"),
        "words_": F.filter(F.split(text, SPACE), lambda word: word != ""),
    })
    windows = F.when(F.size("words_") >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size("words_") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("words_", i, WINDOW))))
    counted = split.withColumns({
        "n_words": F.size("words_").cast("long"),
        "word_chars": F.length(F.array_join("words_", "")).cast("long"),
        "windows_": F.coalesce(windows, F.array().cast("array<long>")),
    }).drop("words_")
    return counted.withColumn("n_repeat_words", F.when(
        F.size(F.array_distinct("windows_")) < F.size("windows_"), _repeated_words(F.col("windows_"))
    ).otherwise(0).cast("long")).drop("windows_")


def _line_hash(line: Column) -> Column:
    """Lines count as equal if they differ only in case, spacing and digits."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, r"[\s\d]+", " "))))


def frequent_lines(docs: DataFrame, min_docs: int, max_share: float) -> DataFrame:
    """Per document, the hashes of its lines that are above its host's limits.

    A line is above them when it stands in more than ``min_docs`` documents of
    the host (``source``) and in more than ``max_share`` of them.  Documents
    with the same text count once, so that copies don't make each other's
    lines look frequent.
    Returns doc_id, source, ``hashes`` and ``chars``, their length in the text.
    """
    # Stored, since three counts read the hashed lines.
    lines = materialize(docs.select(
        "doc_id", "source", F.xxhash64("text").alias("document"),
        F.transform(F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)),
                    lambda line: F.struct(_line_hash(line).alias("hash"), F.length(line).alias("chars"))).alias("lines")), "lines")
    rows = lines.select("source", "document", F.explode(F.array_distinct("lines.hash")).alias("hash"))
    hosts = lines.filter(F.size("lines") > 0).groupBy("source").agg(F.count_distinct("document").alias("documents"))
    common = rows.groupBy("source", "hash").agg(F.count_distinct("document").alias("n")).filter(F.col("n") > min_docs)
    common = common.join(hosts, common["source"].eqNullSafe(hosts["source"])).filter(
        F.col("n") > max_share * F.col("documents")).select(common["source"].alias("host"), F.col("hash").alias("common"))
    placed = lines.select("doc_id", "source", F.explode("lines").alias("line"))
    return placed.join(common, placed["source"].eqNullSafe(common["host"]) & (F.col("line.hash") == F.col("common"))).groupBy(
        "doc_id", "source").agg(F.collect_set("common").alias("hashes"), F.sum("line.chars").alias("chars"))


def judge(docs: DataFrame, min_words: int = 20, max_repeat_pct: int = 30, min_docs: int = 10,
          max_share: float = 0.02, max_removed: float = 0.7) -> DataFrame:
    """``docs`` with counts, ``base_failed``, ``kept`` and the frequent lines' ``hashes``.

    ``base_failed``: under ``min_words`` words, or more than ``max_repeat_pct``
    percent of them in repeated windows.  ``kept``: not failed, and frequent
    lines make up at most ``max_removed`` of the text's characters.  Rows that
    share a doc_id and source share their lines' verdict.  Null ids and
    sources are values like any other.  Columns of ``docs`` with the added
    ones' names are replaced.
    """
    docs = docs.drop("base_failed", "kept", "hashes")
    found = frequent_lines(docs.select("doc_id", "source", "text"), min_docs, max_share).withColumnsRenamed(
        {"doc_id": "found_id", "source": "found_source", "chars": "removed_chars_"})
    judged = text_counts(docs).withColumn("text_chars_", F.length("text"))
    judged = judged.join(
        found, judged["doc_id"].eqNullSafe(found["found_id"]) & judged["source"].eqNullSafe(found["found_source"]), "left")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words"))
    depleted = F.coalesce(F.col("removed_chars_") > max_removed * F.col("text_chars_"), F.lit(False))
    return judged.withColumns({"base_failed": failed, "kept": ~failed & ~depleted}).drop(
        "found_id", "found_source", "removed_chars_", "text_chars_")


def apply_quality_rules(docs: DataFrame, **limits) -> DataFrame:
    """``docs`` without rejected documents and without frequent lines.

    Repeated rows are judged alike; all columns of ``docs`` stay as they are.
    """
    # Stored first, so that the verdict isn't worked out again inside a filter.
    judged = judge(set_aside(docs, "doc_id", "source", "text"), **limits)
    judged = materialize(judged.select("doc_id", "source", "text", "others_", "hashes", "kept"), "quality").filter("kept")
    text = F.when(F.col("hashes").isNull(), F.col("text")).otherwise(F.array_join(F.filter(
        F.split("text", "\n"), lambda line: ~F.array_contains("hashes", _line_hash(line))), "\n"))
    return put_back(judged.withColumn("text", text), docs.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdicts of all documents."""
    return judge(documents(spark, folder).select("doc_id", "source", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")

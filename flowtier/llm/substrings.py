"""Exact removal of long byte strings that occurred before.

A suffix array of a whole corpus would order every byte position.  Here only
positions that may repeat are ordered, one bucket of suffixes at a time.  The
cover sample that decides this is chosen by content: each string of the given
length is represented by the lowest hash of the shorter strings inside it, so
equal strings are always represented by the same place, and it needs a
fraction of the samples of a cover at fixed distances.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtier.llm.texts import documents, text_blocks
from flowtier.session import materialize, ship_package

SAMPLE = 32  # bytes of a sampled string
MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)]
LOW_BITS = np.uint64(0xFFFFFFFF)
BLOCK_BYTES = 1_000_000


def _mixed(parts: list[np.ndarray]) -> np.ndarray:
    """A 64-bit hash of neighbouring 64-bit values."""
    h = parts[0] * MIX[0]
    for part, factor in zip(parts[1:], MIX[1:]):
        h ^= h >> np.uint64(29)
        h += part
        h *= factor
    h ^= h >> np.uint64(32)
    return h


def _lowest(h: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        h, size = np.minimum(h[:-size], h[size:]), 2 * size
    return np.minimum(h[:len(h) - (width - size)], h[width - size:]) if size < width else h


def _hashes(samples: np.ndarray, length: int) -> np.ndarray:
    """A hash of each string of ``length`` bytes, from those of the samples in it."""
    last = length - SAMPLE
    n = len(samples) - last
    own = samples[:n]
    for at in [*range(SAMPLE, last, SAMPLE), last]:
        own = _mixed([own, samples[at:at + n]])
    return own


def sample_hashes(b: np.ndarray) -> np.ndarray:
    """A hash of each string of ``SAMPLE`` bytes in ``b``."""
    n = len(b) - SAMPLE + 1
    words = np.ndarray(len(b) - 7, np.uint64, b, strides=(1,))
    return _mixed([words[i:i + n] for i in range(0, SAMPLE, 8)])


def buckets(samples: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each string of ``length`` bytes where its core starts, and each core's hash.

    A string's representative is its sample with the lowest hash, the leftmost
    of several.  The core is the part that all strings have in common whose
    representative is the same and lies in the same half of them.  So equal
    strings have equal cores, at the same distance from their starts.
    """
    width = length - SAMPLE + 1
    half = (width + 1) // 2
    place = np.arange(len(samples), dtype=np.uint64)
    lowest = (_lowest(samples & ~LOW_BITS | place, width) & LOW_BITS).astype(np.int64)
    core = lowest - (lowest - np.arange(len(lowest))) // half * half
    return core, _hashes(samples, length - half + 1)


def _inside(bounds: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of the first n positions start a string that ends in the same text."""
    edge = np.zeros(n + 1, np.int32)
    long = np.diff(bounds) >= length
    edge[bounds[:-1][long]] += 1
    edge[bounds[1:][long] - length + 1] -= 1
    return np.cumsum(edge[:n]) > 0


def _segments(length: int):
    """Rows for each run of neighbouring strings with one core; no two strings of a run are equal."""

    def run(batches):
        for batch in batches:
            for row, b, bounds in text_blocks(batch.column(1), BLOCK_BYTES):
                if len(b) < length:
                    continue
                samples = sample_hashes(np.ascontiguousarray(b))
                own = _hashes(samples, length)
                core, core_hashes = buckets(samples, length)
                inside = _inside(bounds, length, len(own))
                fresh = np.append(True, (core[1:] != core[:-1]) | ~inside[:-1])
                fresh[bounds[:-1][bounds[:-1] < len(own)]] = True
                at = np.flatnonzero(inside)
                starts = np.flatnonzero(fresh & inside)
                if not len(starts):
                    continue
                first = np.searchsorted(at, starts)
                size = np.diff(first, append=len(at))
                place = (np.arange(len(at)) - np.repeat(first, size)).astype(np.uint64)
                whole = np.add.reduceat(own[at] * (place * np.uint64(2) + np.uint64(1)), first)
                doc = np.searchsorted(bounds, starts, "right") - 1
                lo = starts - bounds[doc]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(core_hashes[core[starts]].view(np.int64)), pa.array(whole.view(np.int64)),
                     batch.column(0).take(pa.array(row + doc)), pa.array(lo), pa.array(lo + size)],
                    names=["core", "hash", "doc_id", "start", "end"])

    return run


def _strings(length: int):
    """Rows (hash, doc_id, start) for the strings that start in the rows' ranges."""

    def run(batches):
        for batch in batches:
            for row, data, bounds in text_blocks(batch.column(1), BLOCK_BYTES):
                own = _hashes(sample_hashes(np.ascontiguousarray(data)), length)
                ranges = batch.column(2).slice(row, len(bounds) - 1)
                doc = np.repeat(np.arange(len(ranges)), np.asarray(ranges.value_lengths()))
                lo, hi = (np.asarray(x) for x in ranges.flatten().flatten())
                size = hi - lo
                doc = np.repeat(doc, size)
                start = np.arange(len(doc)) - np.repeat(np.cumsum(size) - size - lo, size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[bounds[doc] + start].view(np.int64)), batch.column(0).take(pa.array(row + doc)),
                     pa.array(start)], names=["hash", "doc_id", "start"])

    return run


def repeated_strings(docs: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` of byte ranges in which each string of
    ``length`` bytes also starts earlier: under a smaller doc_id, or before in
    the same text.

    Ranges may overlap.  ``length`` is at least 40.  Texts are compared as
    UTF-8; null texts are empty.  doc_id identifies a document: null ids are
    left out, and rows that share an id are one document.
    """
    if length < SAMPLE + 8:
        raise ValueError(f"length must be at least {SAMPLE + 8}")
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text").filter("doc_id is not null and text is not null")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    segments = docs.mapInArrow(
        _segments(length), f"core long, hash long, doc_id {id_type}, start long, end long")
    # A bucket holds the strings with one core, in runs.  Most buckets have a single run and go here.
    shared = materialize(segments.groupBy("core").agg(
        F.count("*").alias("n"), (F.min("hash") != F.max("hash")).alias("mixed")).filter("n > 1").drop("n"), "buckets")
    placed = materialize(segments.join(shared.hint("merge"), "core"), "segments")
    # Equal runs: all but the first repeat as a whole.
    runs = materialize(placed.groupBy("core", "hash").agg(
        F.min(F.struct("doc_id", "start", "end")).alias("first"), F.count("*").alias("n"), F.first("mixed").alias("mixed")), "runs")
    repeated = _after_first(placed, runs, ["core", "hash"])
    # Different runs may still share strings: those of each first run are told apart one by one.
    mixed = runs.filter("mixed").groupBy("first.doc_id").agg(
        F.collect_list(F.struct("first.start", "first.end")).alias("ranges"))
    strings = materialize(docs.join(mixed, "doc_id").select("doc_id", "text", "ranges").mapInArrow(
        _strings(length), f"hash long, doc_id {id_type}, start long"), "strings").withColumn("end", F.col("start") + 1)
    firsts = strings.groupBy("hash").agg(F.min(F.struct("doc_id", "start", "end")).alias("first"), F.count("*").alias("n"))
    return repeated.unionByName(_after_first(strings, firsts, ["hash"])).withColumn("end", F.col("end") + (length - 1))


def _after_first(placed: DataFrame, firsts: DataFrame, key: list[str]) -> DataFrame:
    """The places of each key but its first.

    A join, since one key may hold a large share of all rows: it can be split over tasks.
    """
    again = firsts.filter("n > 1").select(*key, "first")
    return placed.join(again.hint("merge"), key).filter(
        F.struct("doc_id", "start", "end") > F.col("first")).select("doc_id", "start", "end")


def _cut(batches):
    """Rows (doc_id, n_bytes, spans, kept) from (doc_id, text, ranges)."""
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        kept, spans, sizes = [], [], []
        for text, ranges in zip(batch.column(1), batch.column(2)):
            data = (text.as_py() or "").encode()
            runs = []
            for lo, hi in sorted((r["start"], r["end"]) for r in ranges.as_py() or ()):
                if runs and lo <= runs[-1]["end"]:
                    runs[-1]["end"] = max(runs[-1]["end"], hi)
                else:
                    runs.append({"start": lo, "end": hi})
            edges = [0, *(x for r in runs for x in (r["start"], r["end"])), len(data)]
            kept.append(b"".join(data[i:j] for i, j in zip(edges[::2], edges[1::2])))
            spans.append(runs)
            sizes.append(len(data))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(spans, spans_type), pa.array(kept, pa.binary())],
            names=["doc_id", "n_bytes", "spans", "kept"])


def remove_repeated_strings(docs: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id``, ``n_bytes``, removed ``spans`` and the ``kept`` bytes of every text.

    A byte goes if any string of ``length`` bytes over it starts earlier (see
    ``repeated_strings``).  What is kept may end inside a character, so it is
    binary.  Every row of ``docs`` has one in the result.
    """
    runs = repeated_strings(docs, length)
    # Neighbouring and overlapping ranges are merged before they are gathered by document.
    by_start = Window.partitionBy("doc_id").orderBy("start")
    reach = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.withColumn("fresh", F.coalesce(F.col("start") > reach, F.lit(True))).withColumn(
        "run", F.count_if("fresh").over(by_start.rowsBetween(Window.unboundedPreceding, 0))).groupBy("doc_id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"))
    ranges = materialize(runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges")), "repeats")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").join(ranges, "doc_id", "left").mapInArrow(
        _cut, f"doc_id {id_type}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")


def deduplicated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the 100-byte strings that occurred before: counts and digest."""
    spans = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeated_strings(documents(spark, folder)).select(
        "doc_id", "n_bytes", spans.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))

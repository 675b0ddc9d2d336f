"""SimHash near-duplicate groups.

Every document gets a 64-bit fingerprint of its word shingles.  Fingerprints
that differ in few bits are found through an inverted index of their bytes by
position: b differing bits leave at least 8 - b of the 8 bytes equal.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtier.llm.components import connected_components
from flowtier.llm.texts import documents, text_blocks
from flowtier.session import materialize, ship_package

SEED = 42
CHUNK_WORDS = 500_000


def bit_counts(words: list[bytes], shingle: int) -> tuple[np.ndarray, int]:
    """How many shingle hashes have each of the 64 bits set, and how many there are."""
    from xxhash import xxh64_intdigest

    total, n = np.zeros(64, np.int64), max(len(words) - shingle + 1, min(len(words), 1))
    for first in range(0, n, CHUNK_WORDS):
        part = words[first:first + CHUNK_WORDS + shingle - 1]
        text = b" ".join(part)
        ends = np.cumsum(np.fromiter(map(len, part), np.int64, len(part)) + 1) - 1
        starts = [0, *(ends[:-1] + 1).tolist()]
        ends = ends[shingle - 1:].tolist() or [len(text)]
        hashes = np.array([xxh64_intdigest(text[i:j], SEED) for i, j in zip(starts, ends)], np.uint64)
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return total, n


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and 64-bit ``fingerprint`` (a signed long) of every text.

    Only A to Z are lower-cased; words end at ASCII white space.  A bit is set
    if more than half of the shingles' XXH64 hashes have it.  A text with fewer
    words than a shingle is one shingle; a text without words, or null, gets 0.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")

    def run(batches):
        weights = np.uint64(1) << np.arange(64, dtype=np.uint64)
        for batch in batches:
            for row, data, bounds in text_blocks(batch.column(1)):
                lower, out = data.tobytes().lower(), []
                for i, j in itertools.pairwise(bounds.tolist()):
                    ones, n = bit_counts(lower[i:j].split(), shingle)
                    out.append(weights[2 * ones > n].sum(dtype=np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(out)), pa.array(np.array(out, np.uint64).view(np.int64))],
                    names=["doc_id", "fingerprint"])

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _byte_triples() -> list[int]:
    """Masks of three of the eight bytes such that any four bytes hold one of them.

    The bytes form three groups; a triple lies in one group, or has two bytes
    in one group and the third in the next.  Four bytes over three groups
    always contain such a triple.
    """
    groups = [(0, 1, 2), (3, 4, 5), (6, 7)]
    triples = [t for g in groups for t in itertools.combinations(g, 3)]
    triples += [(*two, one) for i, g in enumerate(groups) for two in itertools.combinations(g, 2)
                for one in groups[(i + 1) % 3]]
    masks = [sum(0xFF << (8 * b) for b in t) for t in triples]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _equal_bytes(a: str, b: str):
    """How many of the eight byte positions two fingerprints share."""
    differ = F.col(a).bitwiseXOR(F.col(b))
    return sum(F.when(differ.bitwiseAND(F.lit((0xFF << (8 * i)) - ((1 << 64) if i == 7 else 0))) == 0, 1).otherwise(0)
               for i in range(8))


def link_fingerprints(fingerprints: DataFrame, max_bits: int = 4) -> DataFrame:
    """``fingerprint`` and ``component`` of all that have a neighbour within
    ``max_bits`` (at most 4) differing bits, directly or over others.

    ``fingerprints`` holds distinct non-null values.  The index lists each of
    them under 20 triples of positional bytes.  First every list links its
    members to one of them; then only members in different components are
    compared, so a list full of near copies of one text costs no more than its
    length.  Candidates must share 8 - max_bits positional bytes and are then
    verified bit by bit.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the index finds up to 4 differing bits")
    near = lambda a, b: (_equal_bytes(a, b) >= 8 - max_bits) & (
        F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_bits)
    masks = F.array(*[F.lit(m) for m in _byte_triples()])
    index = fingerprints.select("fingerprint", F.posexplode(masks).alias("triple", "mask")).select(
        "fingerprint", "triple", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bytes"))
    lists = index.groupBy("triple", "bytes").agg(
        F.min("fingerprint").alias("first"), F.max("fingerprint").alias("last")).filter("first != last")
    shared = materialize(index.join(lists, ["triple", "bytes"]), "simhash_lists")

    stars = connected_components(
        shared.filter(near("fingerprint", "first")).select(F.col("fingerprint").alias("a"), F.col("first").alias("b")))
    named = shared.join(stars.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "triple", "bytes", "fingerprint", F.coalesce("component", "fingerprint").alias("component"))
    largest = named.groupBy("triple", "bytes").agg(
        F.mode("component", True).alias("largest"), F.min("component").alias("low"), F.max("component").alias("high"))
    split = materialize(named.join(largest.filter("low != high").drop("low", "high"), ["triple", "bytes"]), "simhash_lists")
    outside = split.filter("component != largest").select(
        "triple", "bytes", F.col("fingerprint").alias("other"), F.col("component").alias("other_component"))
    across = split.join(outside, ["triple", "bytes"]).filter(
        (F.col("component") != F.col("other_component")) & near("fingerprint", "other"))
    merged = connected_components(across.select(F.col("component").alias("a"), F.col("other_component").alias("b")))

    # A component without a star is a single fingerprint and appears only in ``merged``.
    nodes = stars.unionByName(merged.select("node", F.col("node").alias("component"))).groupBy("node").agg(
        F.max(F.when(F.col("node") != F.col("component"), F.col("component"))).alias("component"))
    return (nodes.select(F.col("node").alias("fingerprint"), F.coalesce("component", "node").alias("component"))
            .join(merged.select(F.col("node").alias("component"), F.col("component").alias("merged")), "component", "left")
            .select("fingerprint", F.coalesce("merged", "component").alias("component")))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    ``component_id`` is the smallest doc_id among all documents reachable over
    fingerprints at most ``max_bits`` apart, the document itself included.
    Copies share a fingerprint, so a group of them enters the search once.
    Every row keeps its row in the result; null doc_ids count as largest.
    """
    found = materialize(fingerprints(docs, shingle), "simhash")
    first = found.groupBy("fingerprint").agg(F.min("doc_id").alias("component_id"))
    groups = link_fingerprints(first.select("fingerprint"), max_bits)
    smallest = first.join(groups, "fingerprint", "left").select(
        "fingerprint", "component_id", F.coalesce("component", "fingerprint").alias("component"))
    lowest = smallest.groupBy("component").agg(F.min("component_id").alias("component_id"))
    ids = materialize(smallest.drop("component_id").join(lowest, "component").drop("component"), "simhash")
    return found.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its near-duplicate group."""
    return near_duplicates(documents(spark, folder)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first_of_group(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` without all but the smallest doc_id of each near-duplicate group.

    Rows whose doc_id is null are kept.
    """
    extra = near_duplicates(docs, shingle, max_bits).filter("doc_id != component_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select([f"`{c}`" for c in docs.columns])

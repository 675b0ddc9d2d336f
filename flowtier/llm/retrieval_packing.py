"""Packs documents into training windows together with lexically similar ones.

Passages are sorted by their heaviest terms and dealt in that order over
tasks.  Each task keeps a BM25 inverted index of the passages at hand, one
shard of the corpus at a time.  An unused passage opens a window, and its best
unused neighbours fill it; the last one is cut and goes on in the next window.
Term statistics cover the whole corpus.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import IntegerType, StructField, StructType

from flowtier.llm.texts import documents
from flowtier.llm.word_tokens import default_tokenizer, load
from flowtier.session import materialize, ship_package

SATURATION, LENGTH_WEIGHT = 1.2, 0.75  # BM25's k1 and b
SHARD = 2048  # passages indexed at once
TOP = ["term_1", "term_2", "term_3"]


def _passages(docs: DataFrame, window: int, end_id: int, path: str) -> DataFrame:
    """Every document's tokens and ``end_id`` in passages: full windows, then a shorter rest."""
    docs = docs.select("doc_id", "text")

    def run(batches):
        words = load(path)
        for batch in batches:
            rows, found = [], []
            for row, ids in enumerate(words.encode_all(batch.column(1))):
                ids = np.append(ids, words.type.type(end_id))
                for start in range(0, len(ids), window):
                    rows.append((row, start, len(ids)))
                    found.append(ids[start:start + window].tobytes())
                if row + 1 == batch.num_rows or len(found) >= 2000:
                    row_no, start, total = np.array(rows, np.int64).reshape(-1, 3).T
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(row_no)), pa.array(start), pa.array(total),
                         pa.array(found, pa.binary())], names=["doc_id", "start", "doc_tokens", "tokens"])
                    rows, found = [], []

    return docs.mapInArrow(run, f"doc_id {_id_type(docs)}, start long, doc_tokens long, tokens binary")


def _id_type(df: DataFrame) -> str:
    return df.schema["doc_id"].dataType.simpleString()


def _tokens(batch: pa.RecordBatch, path: str) -> list[np.ndarray]:
    return [np.frombuffer(t, load(path).type) for t in batch.column("tokens").to_pylist()]


def _terms(tokens: list[np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each passage's distinct terms in order, as passage numbers, terms and their counts."""
    kind = np.uint32 if len(tokens) * size < 1 << 32 else np.int64  # short keys are sorted in half the time
    keys = np.repeat(np.arange(len(tokens), dtype=kind) * kind(size), [len(t) for t in tokens]) + np.concatenate(tokens)
    keys.sort()
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    passage, term = np.divmod(keys[first].astype(np.int64), size)
    return passage, term, np.diff(first, append=len(keys))


class Statistics:
    """Term weights over all passages: one number per vocabulary entry, whatever the corpus' size."""

    def __init__(self, passages: DataFrame, path: str):
        def count(batches):
            words = load(path)
            holding = np.zeros(words.size, np.int64)
            n = length = 0
            for batch in batches:
                tokens = _tokens(batch, path)
                if tokens:
                    holding += np.bincount(_terms(tokens, words.size)[1], minlength=words.size)
                    n, length = n + len(tokens), length + sum(map(len, tokens))
            some = np.flatnonzero(holding)
            yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *some]), pa.array([length, n, *holding[some]])],
                                             names=["term", "n"])

        totals = passages.select("tokens").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n"))
        found = dict(totals.toLocalIterator())
        length, n = found.pop(-2, 0), found.pop(-1, 0)
        self.mean_length = length / max(n, 1)
        holding = np.zeros(max(found, default=0) + 1)
        holding[list(found)] = list(found.values())
        self.rarity = np.log1p((n - holding + 0.5) / (holding + 0.5))

    def weights(self, term: np.ndarray, count: np.ndarray, length: np.ndarray) -> np.ndarray:
        """BM25 weight of terms that stand ``count`` times in passages of ``length`` tokens."""
        slack = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * length / self.mean_length)
        return self.rarity[term] * count * (SATURATION + 1) / (count + slack)


class Shard:
    """Inverted index of some passages."""

    def __init__(self, tokens: list[np.ndarray], statistics: Statistics):
        passage, term, count = _terms(tokens, len(statistics.rarity))
        weight = statistics.weights(term, count, np.array([len(t) for t in tokens])[passage])
        order = np.argsort(term, kind="stable")
        self.passage, self.weight = passage[order], weight[order]
        self.first = np.searchsorted(term[order], np.arange(len(statistics.rarity) + 1)).tolist()
        self.size = len(tokens)

    def scores(self, tokens: np.ndarray) -> np.ndarray:
        """BM25 score of every passage for the distinct terms of ``tokens``."""
        lists = [slice(self.first[t], self.first[t + 1]) for t in np.unique(tokens).tolist()]
        return np.bincount(np.concatenate([self.passage[x] for x in lists]),
                           np.concatenate([self.weight[x] for x in lists]), self.size)


def fill_windows(passages, window: int, statistics: Statistics, shard: int = SHARD):
    """Windows of exactly ``window`` tokens, each a list of (passage key, start, tokens).

    ``passages`` yields (key, tokens) in an order that puts similar ones near
    each other.  A shard is indexed anew once half of it is used.  What is
    left at the end goes into windows as long as powers of two.
    """
    passages, waiting = iter(passages), []
    rest = None  # the passage at hand and how much of it is placed: (key, start, tokens)
    filled, room, seed = [], window, None
    while True:
        for passage in passages:
            waiting.append(passage)
            if len(waiting) >= shard:
                break
        last = len(waiting) < shard
        if not waiting:
            break
        index = Shard([tokens for _, tokens in waiting], statistics)
        unused = np.full(len(waiting), True)
        left = len(waiting)
        while left > (0 if last else shard // 2):
            if rest is None and not filled:
                at = int(unused.argmax())
                rest, unused[at], left = (waiting[at][0], 0, waiting[at][1]), False, left - 1
            if not filled:
                seed = rest[2]
            best = iter(np.argsort(np.where(unused, -index.scores(seed), np.inf), kind="stable")[:left].tolist())
            while room:
                if rest is None:
                    at = next(best, None)
                    if at is None:
                        break
                    rest, unused[at], left = (waiting[at][0], 0, waiting[at][1]), False, left - 1
                room, rest = _place(rest, room, filled)
            if not room:
                yield filled
                filled, room = [], window
        waiting = [waiting[i] for i in np.flatnonzero(unused)]
    ends = [*filled, *([(rest[0], rest[1], rest[2][rest[1]:])] if rest else [])]
    total = sum(len(tokens) for *_, tokens in ends)
    ends, rest = iter(ends), None
    while total:
        filled, room = [], min(window, 1 << (total.bit_length() - 1))
        total -= room
        while room:
            key, start, tokens = rest or next(ends)
            filled.append((key, start, tokens[:room]))
            rest = (key, start + room, tokens[room:]) if len(tokens) > room else None
            room -= len(filled[-1][2])
        yield filled


def _place(passage, room: int, filled: list):
    """Put what fits of a passage into the open window; returns the room left and the passage if it isn't used up."""
    key, start, tokens = passage
    part = tokens[start:start + room]
    filled.append((key, start, part))
    start += len(part)
    return room - len(part), (key, start, tokens) if start < len(tokens) else None


def pack_with_neighbours(docs: DataFrame, window: int = 4096, end_id: int = 2, tokenizer: str | None = None,
                         with_ids: bool = True) -> DataFrame:
    """Every document's tokens, ended by ``end_id``, in windows shared with similar documents.

    Returns one row per piece: ``doc_id``, ``start`` (the document's tokens
    before it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` in that sequence, and with ``with_ids`` the tokens ``ids``.
    Other columns are left out.  All sequences are full, but for a few at the
    end of each task, whose lengths are powers of two.  Full windows of a long
    document stand alone.  Rows with the same or a null id are documents of
    their own, copies included; a null or empty text is the end token alone.
    """
    path = tokenizer or default_tokenizer()
    ship_package(docs.sparkSession)
    passages = materialize(_passages(docs, window, end_id, path), "passages")
    statistics = Statistics(passages, path)
    id_type = to_arrow_type(passages.schema["doc_id"].dataType)
    names = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = ", ".join([f"doc_id {_id_type(passages)}", *(f"{n} long" for n in names), *["ids array<int>"] * with_ids])

    def heaviest(batches):
        """Adds the three terms of most weight in each passage."""
        size = load(path).size
        for batch in batches:
            tokens = _tokens(batch, path)
            if tokens:
                passage, term, count = _terms(tokens, size)
                weight = statistics.weights(term, count, np.array([len(t) for t in tokens])[passage])
                order = np.lexsort((-weight, passage))
                first = np.searchsorted(passage, np.arange(len(tokens)))
                terms = np.diff(np.append(first, len(passage)))
                top = [np.where(i < terms, term[order[np.minimum(first + i, len(order) - 1)]], -1) for i in range(3)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(t, pa.int32()) for t in top)],
                                                 names=[*batch.schema.names, *TOP])

    def keyed(batches):
        for batch in batches:
            yield from zip(zip(*(batch.column(c).to_pylist() for c in ("doc_id", "start", "doc_tokens"))),
                           _tokens(batch, path))

    def table(windows, odd: int):
        """The pieces of each window, some windows to a batch."""
        rows = []
        sequence = (TaskContext.get().partitionId() << 36) + odd
        while True:
            pieces = next(windows, None)
            if rows and (pieces is None or len(rows) >= 2000):
                *columns, ids = zip(*rows)
                columns = [pa.array(c, pa.int64() if i else id_type) for i, c in enumerate(columns)]
                yield pa.RecordBatch.from_arrays([*columns, *[pa.array(ids, pa.list_(pa.int32()))] * with_ids],
                                                 names=["doc_id", *names, *["ids"] * with_ids])
                rows = []
            if pieces is None:
                return
            offset = 0
            for (doc_id, before, total), start, tokens in pieces:
                rows.append((doc_id, before + start, len(tokens), zlib.crc32(tokens.astype("<u4")), total, sequence,
                             offset, tokens if with_ids else None))
                offset += len(tokens)
            sequence += 2

    full = F.col("doc_tokens") - F.col("start") >= window
    shared = passages.filter(~full).mapInArrow(heaviest, StructType([*passages.schema, *(StructField(t, IntegerType()) for t in TOP)]))
    shared = shared.repartitionByRange(*TOP, "doc_id", "start").sortWithinPartitions(*TOP, "doc_id", "start")
    alone = passages.filter(full).mapInArrow(
        lambda batches: table(([(key, 0, tokens)] for key, tokens in keyed(batches)), 0), schema)
    return alone.unionByName(shared.mapInArrow(
        lambda batches: table(fill_windows(keyed(batches), window, statistics), 1), schema))


def neighbour_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where all documents' tokens stand in windows of 4096, with checksums in place of the tokens."""
    return pack_with_neighbours(documents(spark, folder), with_ids=False)

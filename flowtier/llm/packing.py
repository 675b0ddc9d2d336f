"""Best-fit packing of tokenised documents into fixed-length sequences.

Pieces are dealt over partitions and packed there by best-fit decreasing.
Lower bounds from dual-feasible functions certify partitions that need no
fewer sequences; the others exchange their pieces and are packed again.
"""

from __future__ import annotations

import functools
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from flowtier.llm.bpe import default_tokenizer, load
from flowtier.llm.texts import documents, text_blocks
from flowtier.session import materialize, ship_package

PIECES = "doc_id {id}, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, capacity: int, end_id: int, tokenizer: str | None = None,
                 with_ids: bool = False) -> DataFrame:
    """Every document's tokens, ended by ``end_id``, in pieces of at most ``capacity``.

    Only documents longer than that are cut; all their pieces are full but
    the first.  ``with_ids`` adds the column ``ids`` with the tokens.  A null
    or empty text is the end token alone.
    """
    path = tokenizer or default_tokenizer()
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")

    def run(batches):
        bpe = load(path)
        for batch in batches:
            doc_ids = batch.column(0)
            for row, data, bounds in text_blocks(batch.column(1)):
                ids, ends = bpe.encode(data, bounds)
                ids = np.insert(ids, ends[1:], end_id).astype("<u4")
                ends = ends + np.arange(len(ends))
                sizes = np.diff(ends)
                count = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), count)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
                first = (sizes - (count - 1) * capacity)[doc]
                start = np.where(piece == 0, 0, first + (piece - 1) * capacity)
                length = np.where(piece == 0, first, capacity)
                at = ends[doc] + start
                out = [doc_ids.take(pa.array(row + doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                       pa.array([zlib.crc32(ids[i:i + n]) for i, n in zip(at.tolist(), length.tolist())], pa.int64())]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    out.append(pa.ListArray.from_arrays(
                        pa.array(np.append(at, len(ids)), pa.int32()), pa.array(ids.view(np.int32))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(out, names=names)

    schema = PIECES.format(id=docs.schema["doc_id"].dataType.simpleString())
    return docs.mapInArrow(run, schema + (", ids array<int>" if with_ids else ""))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and place of each item; the longest item goes first,
    each into the fullest sequence that still has room for it."""
    bins, places = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_room = [[] for _ in range(capacity + 1)]  # sequences by free places
    some = 0  # bit r is set if a sequence has r free places
    n = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        fits = some >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                some ^= 1 << room
        else:
            room, b, n = capacity, n, n + 1
        bins[item], places[item] = b, capacity - room
        if room > length:
            with_room[room - length].append(b)
            some |= 1 << (room - length)
    return bins, places


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that any packing needs.

    A dual-feasible function maps lengths so that whatever fits a sequence
    still does; so the mapped total, in sequences, is a bound too.  Two
    families are tried: one drops the short lengths and fills up the long
    ones, one rounds to a fraction of the capacity.
    """
    size, count = np.unique(lengths, return_counts=True)
    best = -(-int(size @ count) // capacity)
    for short in range(1, capacity // 2 + 1):
        total = np.where(size > capacity - short, capacity, np.where(size < short, 0, size)) @ count
        best = max(best, -(-int(total) // capacity))
    for k in range(1, 33):
        parts = (k + 1) * size
        total = np.where(parts % capacity == 0, size * k, parts // capacity * capacity) @ count
        best = max(best, -(-int(total) // (capacity * k)))
    return best


def _packer(capacity: int, turn: int, exchange: bool):
    """Packs the pieces of one task; ``packing_open`` marks those to exchange."""

    def run(key, rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy()
        bins, places = best_fit_decreasing(lengths, capacity)
        used = np.bincount(bins, lengths)
        proven = len(used) <= fewest_sequences(lengths, capacity)
        again = bins == used.argmin() if proven else np.full(len(bins), True)
        return rows.drop(columns="packing_task").assign(
            sequence_id=(turn << 56) + (int(key[0]) << 28) + bins, offset=places, packing_open=again & exchange)

    return run


def pack(pieces: DataFrame, capacity: int, items_per_task: int = 250_000, rounds: int = 3) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in few sequences of ``capacity``.

    Each piece needs a ``length`` from 1 to ``capacity``.  Pieces are dealt at
    random over partitions of about ``items_per_task``.  After each round,
    partitions whose count of sequences meets its lower bound are kept, but
    for their emptiest sequence.  All others, and those sequences, exchange
    their pieces and are packed anew for up to ``rounds`` rounds; the old
    packing stays where the new one isn't better.  An empty table stays empty.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset", "packing_task", "packing_open"), "packing")
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType()),
                         StructField("packing_open", BooleanType())])
    ship_package(pieces.sparkSession)
    closed, open_ = [], None  # open_: the best packing yet of the pieces that are still exchanged
    for turn in range(rounds + 1):
        left = pieces if open_ is None else open_.drop("sequence_id", "offset", "packing_open")
        tasks = max(1, -(-left.count() // items_per_task))
        dealt = left.withColumn(
            "packing_task", F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(turn)), F.lit(tasks)))
        packed = materialize(
            dealt.groupBy("packing_task").applyInPandas(_packer(capacity, turn, tasks > 1), schema), "packing")
        if open_ is not None and _sequences(packed) >= _sequences(open_):
            break
        closed.append(packed.filter("not packing_open"))
        open_ = packed.filter("packing_open")
        if open_.isEmpty():
            break
    return functools.reduce(DataFrame.unionByName, [*closed, open_]).drop("packing_open")


def _sequences(packed: DataFrame) -> int:
    return packed.select("sequence_id").distinct().count()


def pack_documents(docs: DataFrame, capacity: int = 1024, end_id: int = 2, tokenizer: str | None = None,
                   with_ids: bool = True) -> DataFrame:
    """Whole documents as token pieces, each with its tokens ``ids``, its sequence and its place there.

    Without ``with_ids``, ``ids_crc32`` alone tells the tokens.
    """
    pieces = token_pieces(docs, capacity, end_id, tokenizer, with_ids)
    if not with_ids:
        return pack(pieces, capacity)
    # Tokens are wide, so they join their places once instead of moving with each round of packing.
    pieces = materialize(pieces.withColumn("piece_id", F.monotonically_increasing_id()), "pieces")
    return pieces.join(pack(pieces.select("piece_id", "length"), capacity).drop("length"), "piece_id").drop("piece_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where all documents' tokens stand in sequences of 1024, with checksums in place of the tokens."""
    return pack_documents(documents(spark, folder), with_ids=False)

"""Byte-level BPE encoding and decoding by forced-boundary splitting.

Two neighbouring bytes that never stand side by side inside any vocabulary
token can never end up in one token, so a text may be cut between them, the
fragments encoded on their own and the ids concatenated.  The fragments of
natural text repeat so much that most come from a small per-worker cache.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from flowtier.llm.texts import documents, text_blocks
from flowtier.session import ship_package

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHE_FRAGMENTS = 400_000  # entries of a worker's cache, some 100 bytes each
BLOCK_FRAGMENTS = 500_000  # fragments or ids handled at once


def default_tokenizer() -> str:
    """The tokenizer file used when none is given, from the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_chars() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class _Fragments(dict):
    """Encoded ids by fragment, filled on demand and emptied when it grows too large."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, fragment: bytes) -> bytes:
        if len(self) >= CACHE_FRAGMENTS:
            self.clear()
        ids = array("I", self.encode(fragment)).tobytes()
        if len(fragment) <= 64:
            self[fragment] = ids
        return ids


class Bpe:
    """Encoder and decoder for one byte-level ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        chars = _byte_chars()
        ranks = {bytes(chars[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        made = [spec["model"]["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)]
                for m in spec["model"]["merges"]]
        if (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or made != sorted(made):
            raise ValueError(f"{path}: not a byte-level vocabulary with ids in merge order")
        core = tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.ids = _Fragments(lambda x: core._encode_single_piece(x) if x.lstrip(b" ").isalpha() and x[:2] != b"  "
                              else core.encode_ordinary(x.decode()))
        self.special = {t.encode(): i for t, i in special.items()}
        self.special_any = re.compile(b"|".join(map(re.escape, self.special)) or rb"(?!)")
        self.ids.update({t: array("I", [i]).tobytes() for t, i in self.special.items()})
        tokens = [b""] * (max([*ranks.values(), *special.values()]) + 1)
        for token, i in [*ranks.items(), *self.special.items()]:
            tokens[i] = token
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_size = np.array([len(t) for t in tokens])
        self.token_start = np.cumsum(self.token_size) - self.token_size
        self.cuts = self._forced_cuts(ranks)

    @staticmethod
    def _forced_cuts(ranks: dict[bytes, int]) -> np.ndarray:
        """For each byte pair: 1 if a text may always be cut between the two, 2
        if it may after a Latin letter of two bytes, else 0.

        The pair must be in no token.  The vocabulary's word pattern must also
        break the same way with and without the cut.  That holds where a run
        of letters or digits is cut or ends, where punctuation ends, and before
        any space; a run of punctuation or white space is never cut.
        """
        inside = np.zeros((256, 256), dtype=bool)
        for token in ranks:
            b = np.frombuffer(token, np.uint8)
            inside[b[:-1], b[1:]] = True
        kind = np.array([0 if c.isspace() else 1 if c.isalpha() else 2 if c.isdigit() else 3
                         for c in map(chr, range(128))])
        cuts = np.zeros((256, 256), dtype=np.uint8)
        left, right = kind[:, None], kind[None, :]
        cuts[:128, :128] = (left > 0) & ((left != right) | (left < 3))
        cuts[128:, :128] = 2
        cuts[:, 0x20] = 1
        return np.where(inside, 0, cuts).astype(np.uint8).ravel()

    def _starts(self, b: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where the fragments of texts laid end to end start."""
        start = np.zeros(len(b), dtype=bool)
        cut = self.cuts[(b[:-1].astype(np.uint16) << 8) | b[1:]]
        start[1:] = cut == 1
        where = np.flatnonzero(cut == 2)
        latin = (b[where - 1] == 0xC3) & (b[where] != 0x97) & (b[where] != 0xB7)
        start[where[latin] + 1] = True
        if self.special_any.search(b):
            for text, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                for m in self.special_any.finditer(b[text:end]):
                    start[text + m.start():text + m.end()] = False
                    start[text + m.start()] = True
                    if text + m.end() < len(b):
                        start[text + m.end()] = True
        start[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
        return np.flatnonzero(start)

    def encode(self, b: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of texts laid end to end in ``b``, text i from bounds[i] to
        bounds[i + 1], and the bounds of each text's ids among them."""
        if not len(b):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        starts = self._starts(b, bounds)
        edges = np.append(starts, len(b))
        blocks = [self._block(b[edges[i]:edges[min(i + BLOCK_FRAGMENTS, len(starts))]],
                              edges[i:i + BLOCK_FRAGMENTS + 1] - edges[i]) for i in range(0, len(starts), BLOCK_FRAGMENTS)]
        ends = np.cumsum(np.concatenate([count for _, count in blocks]))
        return np.concatenate([ids for ids, _ in blocks]), np.concatenate([[0], ends])[np.searchsorted(starts, bounds)]

    def _block(self, b: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of neighbouring fragments, and how many each has."""
        starts, lengths = edges[:-1], np.diff(edges)
        # Fragments of up to 7 bytes are told apart by their bytes and length in one integer.
        words = np.lib.stride_tricks.as_strided(np.concatenate([b, np.zeros(8, np.uint8)]), (len(b), 8), (1, 1))
        short = lengths < 8
        size = lengths[short].astype(np.uint64)
        keys = words[starts[short]].view("<u8").ravel() & ((np.uint64(1) << (size * np.uint64(8))) - np.uint64(1))
        codes = np.empty(len(starts), np.int64)
        codes[short], first = pd.factorize(keys | (size << np.uint64(56)))
        pieces = [k.to_bytes(8, "little")[:k >> 56] for k in first.tolist()]
        data = b.tobytes()
        long = np.array([data[i:i + n] for i, n in zip(starts[~short].tolist(), lengths[~short].tolist())], dtype=object)
        codes[~short], first = pd.factorize(long)
        codes[~short] += len(pieces)
        found = list(map(self.ids.__getitem__, [*pieces, *first]))
        count = np.fromiter(map(len, found), np.int64, len(found)) // 4
        return _gather(np.frombuffer(b"".join(found), "<u4"), np.cumsum(count) - count, count, codes), count[codes]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """The UTF-8 texts of ids laid end to end; broken sequences become U+FFFD."""
        data, size = [], self.token_size[ids]
        for i in range(0, len(ids), BLOCK_FRAGMENTS):
            data.append(_gather(self.token_bytes, self.token_start, self.token_size, ids[i:i + BLOCK_FRAGMENTS]).tobytes())
        data = b"".join(data)
        ends = np.concatenate([[0], np.cumsum(size)])[bounds].tolist()
        return [data[i:j].decode("utf-8", "replace").encode() for i, j in zip(ends, ends[1:])]


def _gather(pool: np.ndarray, start: np.ndarray, size: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The slices pool[start[c]:start[c] + size[c]] of all codes c, laid end to end."""
    each = size[codes]
    ends = np.cumsum(each)
    return pool[np.repeat(start[codes] - (ends - each), each) + np.arange(ends[-1] if len(ends) else 0)]


@functools.lru_cache(2)
def load(path: str) -> Bpe:
    """The tokenizer of a file, kept by each Python worker."""
    return Bpe(path)


def encode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``docs`` with its ``text`` replaced by ``ids``, the text's token ids.

    Ids equal those of the ``tokenizers`` library without added special
    tokens.  A null or empty text has no ids; all other columns pass through.
    """
    path = tokenizer or default_tokenizer()
    ship_package(docs.sparkSession)

    def run(batches):
        bpe = load(path)
        for batch in batches:
            at = batch.schema.get_field_index("text")
            for row, data, bounds in text_blocks(batch.column(at)):
                ids, ends = bpe.encode(data, bounds)
                part = batch.slice(row, len(bounds) - 1)
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.view(np.int32)))
                yield part.set_column(at, pa.field("ids", lists.type), lists)

    return docs.mapInArrow(run, _replaced(docs, "text", StructField("ids", ArrayType(IntegerType()))))


def decode(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``encoded`` with its ``ids`` replaced by the ``text`` they stand for.

    Null ids give an empty text; all other columns pass through.
    """
    path = tokenizer or default_tokenizer()
    ship_package(encoded.sparkSession)

    def run(batches):
        bpe = load(path)
        for batch in batches:
            at = batch.schema.get_field_index("ids")
            for row in range(0, batch.num_rows, 500):
                part = batch.slice(row, 500)
                lists = part.column(at).fill_null(pa.scalar([], part.column(at).type))
                sizes = np.asarray(lists.value_lengths())
                texts = bpe.decode(np.asarray(lists.flatten()), np.concatenate([[0], np.cumsum(sizes)]))
                yield part.set_column(at, pa.field("text", pa.string()), pa.array(texts, pa.binary()).cast(pa.string()))

    return encoded.mapInArrow(run, _replaced(encoded, "ids", StructField("text", StringType())))


def _replaced(df: DataFrame, name: str, field: StructField) -> StructType:
    return StructType([field if f.name == name else f for f in df.schema])


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    encoded = encode(documents(spark, folder).select("doc_id", "text")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        "ids")
    return decode(encoded).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))

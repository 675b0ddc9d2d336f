"""Rearranges texts for fill-in-the-middle training, and restores them.

A text is cut between lines into prefix, middle and suffix, and the middle
goes to the end.  The cuts of a whole batch are found in one scan of its
bytes.  A difference array holds the change of displacement at each cut; its
running sum tells every byte how far it moves.  Restoring reads the same
displacements backwards from the marks in the output.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from flowtier.llm.texts import documents, text_blocks
from flowtier.session import ship_package

MARKS = ("<P>", "<S>", "<M>")  # before prefix, suffix and middle
ADDED = StructType([StructField("form", StringType()), StructField("n_lines", LongType()),
                    StructField("prefix_chars", LongType()), StructField("middle_chars", LongType())])
STEP = 1 << 20  # bytes whose displacements are held at once


def _targets(starts: np.ndarray, shifts: np.ndarray, size: int):
    """For each byte of ``size``, its place plus the shift of the segment it is in.

    ``starts`` are the segments' first bytes in order; empty segments are
    allowed.  Yields slices of the bytes and their targets.
    """
    change, shift = np.diff(shifts, prepend=0), 0
    for i in range(0, size, STEP):
        j = min(i + STEP, size)
        here = slice(*np.searchsorted(starts, [i, j]))
        steps = np.zeros(j - i, np.int64)
        np.add.at(steps, starts[here] - i, change[here])
        steps[0] += shift + i
        steps[1:] += 1
        places = np.cumsum(steps)
        shift = places[-1] - (j - 1)
        yield slice(i, j), places


def _rearrange(b: np.ndarray, bounds: np.ndarray, form: np.ndarray, first: np.ndarray, second: np.ndarray, marks):
    """One block of texts: the new bytes and their bounds, lines, prefix and middle characters."""
    begin, end = bounds[:-1], bounds[1:]
    breaks = np.flatnonzero(b == 10) + 1
    before = np.searchsorted(breaks, begin, "right")
    whole = np.searchsorted(breaks, end, "right") - before
    open_end = (end > begin) & (np.append(b, 10)[end - 1] != 10)
    lines = whole + open_end
    breaks = np.append(breaks, 0)

    def cut(draw):
        after = draw % (lines + 1)
        at = breaks[np.minimum(before + after - 1, len(breaks) - 1)]
        return np.where(after == 0, begin, np.where(after > whole, end, at))

    one, two = cut(first), cut(second)
    a, c = np.minimum(one, two), np.maximum(one, two)
    inner = np.flatnonzero((b & 0xC0) == 0x80)  # bytes that don't start a character
    chars = [to - at - (np.searchsorted(inner, to) - np.searchsorted(inner, at)) for at, to in ((begin, a), (a, c))]

    prefix, middle, suffix = a - begin, c - a, end - c
    p, s, m = map(len, marks)
    size = end - begin + np.where(form == "plain", 0, p + s + m)
    new = np.concatenate([[0], np.cumsum(size)])
    start = new[:-1]
    psm, spm = form == "psm", form == "spm"
    to_prefix = start + np.where(psm, p, np.where(spm, s + suffix + p, 0))
    to_suffix = start + np.where(psm, p + prefix + s, np.where(spm, s, prefix + middle))
    to_middle = start + np.where(psm | spm, p + s + m + prefix + suffix, prefix)
    out = np.empty(new[-1], np.uint8)
    starts = np.stack([begin, a, c], 1).ravel()
    for part, places in _targets(starts, np.stack([to_prefix, to_middle, to_suffix], 1).ravel() - starts, len(b)):
        out[places] = b[part]
    moved = psm | spm
    for mark, to in zip(marks, (to_prefix, to_suffix, to_middle)):
        out[(to[moved] - len(mark))[:, None] + np.arange(len(mark))] = np.frombuffer(mark, np.uint8)
    return out, new, lines, *chars


def _restore(b: np.ndarray, bounds: np.ndarray, form: np.ndarray, marks) -> tuple[np.ndarray, np.ndarray]:
    """The texts that a block of rearranged texts was made from, and their bounds."""
    data = b.tobytes()
    starts, sources, sizes = [], [], []
    size = 0
    for kind, at, to in zip(form, bounds[:-1].tolist(), bounds[1:].tolist()):
        parts = [(at, to)]
        if kind in ("psm", "spm"):
            p, s, m = (data.index(mark, at, to) for mark in marks)
            parts = [(p + len(marks[0]), s if kind == "psm" else m), (m + len(marks[2]), to),
                     (s + len(marks[1]), m if kind == "psm" else p)]
        for x, y in parts:
            starts.append(size)
            sources.append(x)
            size += y - x
        sizes.append(size)
    out = np.empty(size, np.uint8)
    starts = np.array(starts, np.int64)
    for part, places in _targets(starts, np.array(sources, np.int64) - starts, size):
        out[part] = b[places]
    return out, np.array([0, *sizes])


def _strings(b: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1,
                                 [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(b)]).cast(pa.string())


def rearrange(docs: DataFrame, seed: int = 7, moved_percent: int = 100, spm_percent: int = 50,
              marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """``docs`` with each ``text`` cut between lines and its middle moved to the end.

    Two cuts, the form and whether a text is moved at all are drawn from a
    hash of ``seed`` and ``doc_id``, so every run gives the same output;
    repeated ids share their draws, and a null id draws like an empty one.
    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``.  Plain texts stay as they are: those not drawn,
    empty ones and those that hold a mark already.  Also added are ``n_lines``
    and, null for plain texts, ``prefix_chars`` and ``middle_chars``.  A null
    text becomes an empty one.  Other columns pass through; columns with the
    names of added ones are replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce("text", F.lit(""))
    plain = (text == "") | (draws[2] % 100 >= moved_percent)
    for mark in marks:
        plain |= F.contains(text, F.lit(mark))
    docs = docs.drop(*ADDED.names)
    form = F.when(plain, "plain").when(draws[3] % 100 < spm_percent, "spm").otherwise("psm")
    width = len(docs.columns)
    encoded = tuple(m.encode() for m in marks)
    ship_package(docs.sparkSession)

    def run(batches):
        for batch in batches:
            at = batch.schema.get_field_index("text")
            for row, b, bounds in text_blocks(batch.column(at)):
                part = batch.slice(row, len(bounds) - 1)
                kind, first, second = (part.column(width + i).to_numpy(zero_copy_only=False) for i in range(3))
                out, new, lines, *chars = _rearrange(b, bounds, kind, first, second, encoded)
                columns = part.columns[:width]
                columns[at] = _strings(out, new)
                columns += [part.column(width), pa.array(lines), *(pa.array(c, mask=kind == "plain") for c in chars)]
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names[:width], *ADDED.names])

    drawn = docs.select("*", form.alias("fim_form"), draws[0].alias("fim_first"), draws[1].alias("fim_second"))
    return drawn.mapInArrow(run, StructType([*docs.schema, *ADDED]))


def restore(rearranged: DataFrame, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """``rearranged`` with each ``text`` as it was before, told by its marks and ``form`` alone.

    Rows whose form is null or ``plain`` keep their text; all other columns pass through.
    """
    encoded = tuple(m.encode() for m in marks)
    ship_package(rearranged.sparkSession)

    def run(batches):
        for batch in batches:
            at, kind = batch.schema.get_field_index("text"), batch.schema.get_field_index("form")
            for row, b, bounds in text_blocks(batch.column(at)):
                part = batch.slice(row, len(bounds) - 1)
                yield part.set_column(at, "text", _strings(*_restore(b, bounds, part.column(kind).to_pylist(), encoded)))

    return rearranged.mapInArrow(run, rearranged.schema)


def middle_last_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut and rearranged, with digests of the output and of the text restored from it."""
    moved = rearrange(documents(spark, folder).select("doc_id", "text")).select(
        "doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("text", 256).alias("output_sha256"), "text")
    return restore(moved).withColumn("restored_sha256", F.sha2("text", 256)).drop("text")

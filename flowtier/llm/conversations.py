"""Finds and repairs faults in the structure of conversations.

Messages are laid out in order over range partitions, so that a very long
conversation spans several of them.  The run of messages that a conversation
has in one partition becomes a pattern of roles and faults.  Each distinct
pattern is solved once (``turn_grammar``), and the runs of a split
conversation are joined by their matrices.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtier.llm.turn_grammar import CUT_OFF, DELETE, INSERT, REROLE, ROLES, flat, product, solve, symbol, whole
from flowtier.session import materialize, ship_package

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
SPACE = " \t\n\v\f\r"
IN_ORDER = ["su", "ua", "au"]  # initials of neighbouring messages that may follow each other


def _laid_out(messages: DataFrame) -> DataFrame:
    """Distinct messages in order: ``place`` grows with conversation, turn, role and text.

    Equal messages of one turn become one row with their number, ``copies``,
    before they are shuffled in order.
    """
    counted = messages.select(
        "conv_id", "turn", *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text"))
    ).groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    return materialize(
        counted.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("place", F.monotonically_increasing_id()), "messages")


def _part() -> Column:
    """The partition in which a place lies."""
    return F.shiftright("place", 33)


def with_faults(laid_out: DataFrame) -> DataFrame:
    """Each message's first fault, null if it has none, without its text."""
    said = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    trimmed = F.rtrim("text", F.lit(SPACE))
    narrow = laid_out.select(
        "conv_id", "turn", "place", "copies", F.substring("role", 1, 1).alias("initial"), said.alias("said"),
        F.when(trimmed == "", BLANK).when(~F.right(trimmed, F.lit(1)).isin(*".!?"), TRUNCATED).alias("fault"))
    first = narrow.groupBy("conv_id", "said").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    return narrow.drop("said").join(first, "place", "left").withColumn(
        "fault", F.when((F.col("fault") == BLANK) | F.col("is_first"), F.col("fault")).otherwise(DUPLICATE)).drop("is_first")


def _solved(patterns: DataFrame) -> DataFrame:
    """Cheapest edits of each pattern on its own, and the matrix to join it to others."""

    def run(batches):
        for batch in batches:
            alone, costs, edits = [], [], []
            for matrix in solve(batch.column(0).to_pylist()):
                alone.append(whole(matrix)[1])
                costs.append([m and m[0] for m in matrix])
                edits.append([m and flat(m[1]) for m in matrix])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(alone, pa.string()), pa.array(costs, pa.list_(pa.int64())),
                 pa.array(edits, pa.list_(pa.string()))], names=["pattern", "alone", "costs", "edits"])

    ship_package(patterns.sparkSession)
    return patterns.mapInArrow(run, "pattern string, alone string, costs array<long>, edits array<string>")


def _split_edits(runs: DataFrame) -> DataFrame:
    """The edits of conversations that span partitions, per run of messages."""

    def run(batches):
        for batch in batches:
            out = []
            for conv_id, parts in zip(batch.column(0), batch.column(1).to_pylist()):
                matrix = None
                for p in parts:
                    step = [None if c is None else (c, e) for c, e in zip(p["costs"], p["edits"])]
                    matrix = product(matrix, step) if matrix else step
                edits = whole(matrix)[1]
                for p in parts:
                    # A run's edits end with those of its last message; inserts go before a message.
                    size = end = 0
                    while size < p["size"]:
                        size += edits[end] in "DKRS"
                        end += 1
                    end = len(edits) if p is parts[-1] else end
                    out.append((conv_id.as_py(), p["part"], edits[:end]))
                    edits = edits[end:]
            columns = zip(*out) if out else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (batch.column(0).type, pa.int64(), pa.string()))],
                names=["conv_id", "part", "edits"])

    return runs.mapInArrow(run, f"conv_id {runs.schema['conv_id'].dataType.simpleString()}, part long, edits string")


def _runs(faults: DataFrame) -> DataFrame:
    """What each conversation has in each partition, with the pattern of its roles and faults."""
    code = F.lit("")
    for role, initial in enumerate([*ROLES, None]):
        for n, fault in enumerate([F.col("fault").isNull(), F.col("fault") == TRUNCATED, F.col("fault").isin(BLANK, DUPLICATE)]):
            is_role = F.col("initial") == initial if initial else ~F.col("initial").isin(*ROLES)
            code = F.when(is_role & fault, symbol(role, n)).otherwise(code)
    runs = faults.groupBy("conv_id", _part().alias("part")).agg(F.array_sort(F.collect_list(
        F.struct("place", "copies", "fault", "initial", code.alias("symbol")))).alias("messages"))
    return materialize(runs.withColumn("pattern", F.array_join("messages.symbol", "")), "runs")


def _edits(runs: DataFrame) -> DataFrame:
    """Every message's edits: inserts before it, its own, and inserts after the last one."""
    solved = materialize(_solved(runs.select("pattern").distinct()), "patterns")
    spans = runs.groupBy("conv_id").agg(F.count("*").alias("n")).filter("n > 1").select(F.col("conv_id").alias("split_id"))
    split = runs.join(spans, F.col("conv_id").eqNullSafe(F.col("split_id")), "left_semi").join(solved, "pattern")
    split = split.groupBy("conv_id").agg(F.array_sort(F.collect_list(
        F.struct("part", F.size("messages").alias("size"), "costs", "edits"))).alias("parts"))
    joined = _split_edits(split).withColumnsRenamed({"conv_id": "split_id", "part": "split_part"})
    edits = runs.join(solved.select("pattern", "alone"), "pattern").join(
        joined, F.col("conv_id").eqNullSafe(F.col("split_id")) & (F.col("part") == F.col("split_part")), "left")
    each = F.regexp_extract_all(F.coalesce("edits", "alone"), F.lit("([IJ]*[DKRS](?:[IJ]+$)?)"))
    return edits.select("conv_id", F.explode(F.arrays_zip("messages", each.alias("edits"))).alias("m")).select(
        "conv_id", "m.messages.place", "m.messages.fault", "m.messages.copies", "m.edits")


def _repaired(laid_out: DataFrame, runs: DataFrame) -> DataFrame:
    # Further copies are deleted right after the first one's own edit.
    edits = _edits(runs).withColumn("edits", F.regexp_replace(
        "edits", F.lit("([DKRS])"), F.concat(F.lit("$1"), F.expr("repeat('D', int(copies - 1))"))))
    rows = edits.join(laid_out.select("place", "turn", "role", "text"), "place").select(
        "*", F.length(F.regexp_extract("edits", "^[IJ]*", 0)).alias("own"), F.posexplode(F.split("edits", "")).alias("step", "edit"))
    inserted = F.col("edit").isin("I", "J")
    return rows.select(
        "conv_id", "place", "step", F.when(~inserted, F.col("turn")).alias("turn"),
        F.when(F.col("edit").isin("I", "R"), "user").when(F.col("edit").isin("J", "S"), "assistant").otherwise(F.col("role")).alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"),
        F.when(inserted, None).when((F.col("step") == F.col("own")) | (F.col("fault") == BLANK), F.col("fault"))
        .otherwise(DUPLICATE).alias("fault"),
        F.translate("edit", "JS", "IR").alias("edit"))


def repair(messages: DataFrame) -> DataFrame:
    """The messages of each conversation with the cheapest edits that put its roles in order.

    A repaired conversation may start with a system message; then user and
    assistant take turns, and the assistant has the last word.  One row per
    message, in the order of ``place`` and ``step``: ``edit`` is K(eep),
    R(erole), D(elete) or I(nsert an empty message), ``role`` and ``text`` are
    those after the edit, and ``fault`` is ``blank``, ``duplicate``,
    ``truncated`` or null.  Drop the rows with edit D to get the repaired
    conversations.

    Messages are taken by ``turn``, null first, then by role and text.  A null
    role or text is one space; rows with a null ``conv_id`` are one
    conversation.  A repeated row is a duplicate.  Other columns are left out.
    """
    laid_out = _laid_out(messages)
    return _repaired(laid_out, _runs(with_faults(laid_out)))


def _digests(repaired: DataFrame) -> DataFrame:
    """Cost, edits and text digest of each conversation.

    A digest depends on all text before it, so a conversation's rows pass one
    task in order; only its edits are held there.
    """
    price = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}

    def run(batches):
        conversation, state = None, None

        def row():
            conv_id, digest, edits, cost, _ = state
            return pa.RecordBatch.from_arrays(
                [conv_id, pa.array([cost], pa.int64()), pa.array(["".join(edits)]), pa.array([digest.hexdigest()])],
                names=["conv_id", "cost", "audit", "repaired_sha256"])

        done = []
        for batch in batches:
            ids = batch.column(0)
            for i, (conv_id, role, text, fault, edit) in enumerate(zip(*(c.to_pylist() for c in batch.columns))):
                if state is None or conv_id != conversation:
                    done += [row()] if state else []
                    conversation, state = conv_id, [ids.slice(i, 1), hashlib.sha256(), [], 0, False]
                state[2].append(edit)
                state[3] += price[edit] + CUT_OFF * (fault == TRUNCATED and edit != "D")
                if edit != "D":
                    state[1].update(f"{chr(10) * state[4]}{role}:{text}".encode())
                    state[4] = True
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
                done = []
        if state:
            yield row()

    rows = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return rows.select("conv_id", "role", "text", "fault", "edit").mapInArrow(
        run, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, cost long, audit string, repaired_sha256 string")


def _pair(a: Column, b: Column) -> Column:
    return F.concat(a, b)


def structure_report(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation, its faults and what ``repair`` does about them.

    ``gaps`` are turn numbers missing between the first and the last one,
    ``illegal`` neighbouring messages whose roles may not follow each other;
    ``blank``, ``duplicate`` and ``truncated`` count messages by fault.
    ``cost`` and ``audit`` are those of the edits, and ``repaired_sha256`` is
    the digest of the repaired ``role:text`` lines.  ``conversations`` lists
    the ``conv_id`` values to report, in case some have no messages; those
    have zeros and an empty audit.
    """
    laid_out = _laid_out(messages)
    faults = materialize(with_faults(laid_out), "faults")
    runs = _runs(faults)
    more = F.col("copies") - 1
    counts = faults.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"),
        F.sum(F.when(F.col("fault") == BLANK, F.col("copies"))).alias("blank"),
        F.sum(F.when(F.col("fault") == DUPLICATE, F.col("copies")).when(F.col("fault") == BLANK, 0).otherwise(more)).alias("duplicate"),
        F.count_if(F.col("fault") == TRUNCATED).alias("truncated"), F.sum(more).alias("copied"))

    def out_of_order(initials: Column) -> Column:
        pairs = F.zip_with(initials, F.slice(initials, F.lit(2), F.size(initials)), _pair)
        return F.size(F.filter(pairs, lambda p: ~p.isin(*IN_ORDER)))

    initials = F.col("messages.initial")
    order = runs.groupBy("conv_id").agg(
        F.sum(out_of_order(initials)).alias("within"),
        F.array_sort(F.collect_list(F.struct("part", F.element_at(initials, 1).alias("first"),
                                             F.element_at(initials, -1).alias("last")))).alias("ends"))
    after = F.zip_with("ends.last", F.slice("ends.first", F.lit(2), F.size("ends")), _pair)
    order = order.select("conv_id", (F.col("within") + F.size(F.filter(after, lambda p: ~p.isin(*IN_ORDER)))).alias("illegal"))
    report = conversations if conversations is not None else messages
    report = report.select("conv_id").distinct()
    for part in (counts, order, _digests(_repaired(laid_out, runs))):
        part = part.withColumnRenamed("conv_id", "same_id")
        report = report.join(part, F.col("conv_id").eqNullSafe(F.col("same_id")), "left").drop("same_id")
    zero = F.lit(0).cast("long")
    return report.select(
        "conv_id", *(F.coalesce(c, zero).alias(c) for c in ("gaps", "blank", "duplicate", "truncated")),
        F.coalesce(F.col("illegal") + F.col("copied"), zero).alias("illegal"), F.coalesce("cost", zero).alias("cost"),
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))

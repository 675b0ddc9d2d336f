"""Toxicity scores from class-conditional Kneser-Ney models.

Toxic and ordinary training texts each give a distribution over words.  A word
is read in steps, by its beginnings: each step has a probability given the one
before, so that inflected and compound forms of an expression support each
other.  What discounting takes off a step goes to a distribution that both
classes share: Kneser-Ney continuation counts, the number of different words
that a beginning has led to.  So rare words, about which the classes say little,
count alike for both.

The model is a table with a row for each beginning and word of the training
texts.  Texts are kept as places in the word list of their block, and only these
lists are joined to the model.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtier.llm.texts import documents
from flowtier.session import materialize, ship_package

BEGINNINGS = (4, 8)  # letters
DISCOUNT = 0.75
BLOCK_LETTERS = 8_000_000
WORDS = re.compile(r"[^\W_]+")
MODELS = ("trial", "full")  # the first knows the texts of fold 0, the second all
STRONGEST = 3  # words that are looked at besides the whole text


def _blocks(batches, column: int):
    """Record batches in slices of about ``BLOCK_LETTERS``, each with its texts' lower-case words."""
    for batch in batches:
        words, size, start = [], 0, 0
        for row, text in enumerate(batch.column(column)):
            text = text.as_py() or ""
            words.append(WORDS.findall(text.lower()))
            size += len(text)
            if size >= BLOCK_LETTERS or row == len(batch) - 1:
                yield batch.slice(start, len(words)), words
                words, size, start = [], 0, row + 1


def _listed(words: list[list[str]]) -> tuple[pa.Array, np.ndarray]:
    """The different words of some texts, and the place of each of the texts' words among them."""
    found = pa.array([w for text in words for w in text], pa.string()).dictionary_encode()
    return found.dictionary, found.indices.to_numpy()


def _word_counts(batches):
    """Per block of training texts (text, toxic, fold): each word's number by fold and class."""
    for rows, words in _blocks(batches, 0):
        listed, at = _listed(words)
        group = np.asarray(rows.column(2)) * 2 + np.asarray(rows.column(1))
        counts = np.bincount(at * 4 + np.repeat(group, [len(w) for w in words]), minlength=4 * len(listed))
        yield pa.RecordBatch.from_arrays(
            [listed, *(pa.array(c) for c in counts.reshape(-1, 4).T)], names=["word", "o0", "t0", "o1", "t1"])


def steps(word: Column) -> Column:
    """The beginnings of a word, marked by ``~``, and the word itself."""
    return F.array_compact(F.array(*(
        F.when(F.length(word) > n, F.concat(F.substring(word, 1, n), F.lit("~"))) for n in BEGINNINGS), word))


def train(labelled: DataFrame) -> DataFrame:
    """The model of ``labelled`` (text, toxic 0 or 1, fold 0 or 1).

    Per ``step``: for each of ``MODELS`` log P(step | toxic) - log P(step | ordinary),
    given the step before, and under ``new_*`` the same for a next step that no
    training text has.  The row of the empty step is the start of all words.
    """
    ship_package(labelled.sparkSession)
    counts = labelled.select("text", F.col("toxic").cast("int"), F.col("fold").cast("int")).mapInArrow(
        _word_counts, "word string, o0 long, t0 long, o1 long, t1 long")
    words = counts.groupBy("word").agg(
        F.sum("o0").alias("trial_o"), F.sum("t0").alias("trial_t"),
        F.sum(F.col("o0") + F.col("o1")).alias("full_o"), F.sum(F.col("t0") + F.col("t1")).alias("full_t"))
    columns = [f"{m}_{c}" for m in MODELS for c in "ot"]
    known = lambda m: F.col(f"{m}_o") + F.col(f"{m}_t") > 0
    ways = words.select(F.posexplode(F.concat(F.array(F.lit("")), steps(F.col("word")))).alias("level", "step"),
                        F.concat(F.array(F.lit("")), steps(F.col("word"))).alias("all"), *columns)
    nodes = materialize(ways.groupBy("step", F.when(F.col("level") > 0, F.get("all", F.col("level") - 1)).alias("before")).agg(
        *(F.sum(c).alias(c) for c in columns), *(F.count_if(known(m)).alias(f"{m}_words") for m in MODELS)), "word_steps")
    after = nodes.filter("before is not null").groupBy("before").agg(
        *(F.count_if(F.col(c) > 0).alias(f"{c}_next") for c in columns))
    # What is left for continuations, by class: discounts, and one for steps that none has.
    spare = lambda c: (DISCOUNT * F.coalesce(f"{c}_next", F.lit(0)) + 1) / (F.col(c) + 1)
    places = nodes.join(after.withColumnRenamed("before", "step"), "step", "left").select(
        F.col("step").alias("before"), *(F.col(f"{m}_words").alias(f"{m}_all_words") for m in MODELS),
        *(F.col(c).alias(f"{c}_all") for c in columns), *(spare(c).alias(f"{c}_spare") for c in columns))

    def ratio(m: str) -> Column:
        shared = F.col(f"{m}_words") / (F.col(f"{m}_all_words") + 1)
        shared = F.when(shared > 0, shared).otherwise(1 / (F.col(f"{m}_all_words") + 1))
        o, t = (F.greatest(F.col(c) - DISCOUNT, F.lit(0)) / (F.col(f"{c}_all") + 1) + F.col(f"{c}_spare") * shared
                for c in (f"{m}_o", f"{m}_t"))
        return F.log(t / o).alias(m)

    # Very many steps follow the start, whose single row is broadcast.
    start = places.filter("before = ''")
    first = nodes.filter("before = ''").join(F.broadcast(start), "before")
    later = nodes.filter("before != ''").join(places.filter("before != ''"), "before")
    ratios = first.unionByName(later).select("step", *(ratio(m) for m in MODELS))
    new = places.select(F.col("before").alias("step"), *(
        F.log(F.col(f"{m}_t_spare") / F.col(f"{m}_o_spare")).alias(f"new_{m}") for m in MODELS))
    # Nothing follows a whole word.  Floats are exact enough and halve what is shuffled later.
    goes_on = (F.col("step") == "") | F.endswith("step", F.lit("~"))
    return materialize(new.join(ratios, "step", "left").select(
        "step", *(F.coalesce(m, F.lit(0.0)).cast("float").alias(m) for m in MODELS),
        *(F.when(goes_on, F.col(f"new_{m}")).otherwise(0.0).cast("float").alias(f"new_{m}") for m in MODELS)), "toxicity_model")


def _index(batches):
    """One row for each block of texts (doc_id, text): its documents, their words as places in
    a word list, that list's words as places in a list of steps, and the steps."""
    block = TaskContext.get().partitionId() << 32
    for rows, words in _blocks(batches, 1):
        listed, at = _listed(words)
        letters = pc.utf8_length(listed)
        ways = pa.concat_arrays([
            *(pc.if_else(pc.greater(letters, n), pc.binary_join_element_wise(pc.utf8_slice_codeunits(listed, 0, n), "~", ""), None)
              for n in BEGINNINGS), listed]).dictionary_encode()
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        raw = lambda places: pa.array([places.astype(np.int32).tobytes()], pa.binary())
        yield pa.RecordBatch.from_arrays([
            pa.array([block]), one(rows.column(0)), one(pa.array([len(w) for w in words], pa.int32())),
            raw(at), raw(ways.indices.fill_null(-1).to_numpy()), one(ways.dictionary)],
            names=["block", "doc_ids", "sizes", "places", "ways", "steps"])
        block += 1


def _word_ratios(ways: np.ndarray, found: pa.Table, start: list[float]) -> np.ndarray:
    """Log ratios by model and word.  ``ways`` has each word's steps, -1 for none, ``found`` the
    model's rows of steps, and ``start`` the log ratios of words that begin like no known one."""
    rows = np.full(max(int(ways.max(initial=-1)), int(found["place"].to_numpy().max(initial=-1))) + 2, -1)
    rows[found["place"].to_numpy()] = np.arange(len(found))
    row = rows[ways]  # the last entry of rows stands for -1
    out = np.zeros((len(MODELS), ways.shape[1]))
    for i, m in enumerate(MODELS):
        ratio, new = (np.append(found[c].to_numpy(), 0.0) for c in (m, f"new_{m}"))
        out[i] = ratio[row].sum(0)
        after = np.full(ways.shape[1], start[i])
        for step in row:
            after = np.where(step >= 0, new[step], after)
        out[i] += np.where(row[-1] >= 0, 0.0, after)
    return out


def _evidence(start: list[float]):
    """Per document of a block and model: the mean log ratio of its words, the highest, and the mean of the ``STRONGEST``."""

    def run(block: pa.Table, found: pa.Table) -> pa.Table:
        ways, places = (np.frombuffer(block[c][0].as_py(), np.int32) for c in ("ways", "places"))
        by_place = _word_ratios(ways.reshape(len(BEGINNINGS) + 1, -1), found, start)
        ends = np.cumsum(block["sizes"][0].values.to_numpy())
        out = np.zeros((len(MODELS), len(ends), 3))
        for doc, own in enumerate(np.split(places, ends[:-1])):
            if len(own):
                best = np.sort(by_place[:, np.unique(own)])[:, -STRONGEST:]
                out[:, doc] = np.column_stack([by_place[:, own].mean(1), best[:, -1], best.sum(1) / STRONGEST])
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), 3).cast(pa.list_(pa.float64())) for x in out]
        return pa.table([block["doc_ids"][0].values, *lists], names=["doc_id", *MODELS])

    return run


def evidence(docs: DataFrame, model: DataFrame) -> DataFrame:
    """``doc_id`` and, for each of ``MODELS``, a list of figures that compare a text's
    length-normalised log-likelihoods.  A text without words, or null, has zeros."""
    ship_package(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    blocks = materialize(docs.select("doc_id", "text").mapInArrow(
        _index, f"block long, doc_ids array<{id_type}>, sizes array<int>, places binary, ways binary, steps array<string>"),
        "indexed_texts")
    start = model.filter("step = ''").first()  # one row, or none without training texts
    key = F.xxhash64("step").alias("key")
    values = [c for m in MODELS for c in (m, f"new_{m}")]
    found = blocks.select(F.col("block").alias("of"), F.posexplode("steps").alias("place", "step")).select("of", "place", key)
    # Stored, so that one shuffle's files are gone before the next begins.
    found = materialize(found.join(model.select(key, *values), "key").drop("key"), "found_steps")
    return blocks.drop("steps").groupBy("block").cogroup(found.groupBy("of")).applyInArrow(
        _evidence([start[f"new_{m}"] if start else 0.0 for m in MODELS]),
        f"doc_id {id_type}, trial array<double>, full array<double>")


def fit(x: np.ndarray, toxic: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights, the last one the intercept, of a logistic regression by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-3])
    w = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (toxic - p) - penalty @ w)
        w += step / max(1, np.abs(step).max() / 2)
    return w


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, fit_rows: int = 50_000) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` of every document.

    ``labels`` has doc_id and toxic (0 or 1).  Documents for which crc32 of the
    doc_id's text leaves 2 modulo 4 are held out: their labels aren't read.
    Remainders 0 and 1 train a first model; how its evidence relates to toxicity is
    fitted on at most ``fit_rows`` of remainder 3, then applied to the evidence
    of a model of all three.  Of several labels for a doc_id the highest counts;
    null ones don't.  Without training labels scores carry no information.  A
    null text is empty; a null doc_id isn't held out.
    """
    part = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4))
    known = labels.filter((part != 2) & F.col("toxic").isNotNull()).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")).withColumn("fold", (part == 3).cast("int"))
    # Labels grow with the documents, so both sides are shuffled rather than one broadcast.
    model = train(docs.select("doc_id", "text").filter(part != 2).join(known.hint("merge"), "doc_id"))
    scored = materialize(evidence(docs, model), "toxicity")
    trial = scored.join(known.filter("fold = 1"), "doc_id").orderBy(F.xxhash64("doc_id")).limit(fit_rows).select(
        "trial", F.col("toxic").cast("double")).toArrow()
    x = np.array(trial.column(0).to_pylist(), float).reshape(-1, 3)
    *weights, intercept = fit(x, trial.column(1).to_numpy()).tolist()
    total = sum((F.get("full", i) * w for i, w in enumerate(weights)), F.lit(intercept))
    return scored.select(
        "doc_id", F.coalesce(part == 2, F.lit(False)).alias("held_out"), (1 / (1 + F.exp(-total))).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learnt from the folder's labels."""
    return score_toxicity(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))

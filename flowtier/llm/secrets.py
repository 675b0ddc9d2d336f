"""Secret scanning over an incremental ledger of text versions.

Texts are addressed by their SHA-256.  A ledger in shared storage records
which text was scanned with which version of which rule, and what was found,
so that each version of a document is scanned once per rule, wherever and
however often it occurs.  Everything is a DataFrame expression.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtier.llm.texts import documents, put_back, set_aside
from flowtier.session import new_output_dir


class Rule(NamedTuple):
    """Matches of ``pattern`` whose ``group`` has at least ``min_chars`` characters."""

    kind: str
    pattern: str
    group: int
    min_chars: int

    @property
    def version(self) -> str:
        return hashlib.md5(repr(tuple(self)).encode()).hexdigest()


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)


def _matches(text: Column, rule: Rule) -> Column:
    """All matches in order: characters since the last match, of the match, and of its group."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    sizes = F.transform(F.filter(found, lambda x: x["match"].isNotNull()), lambda x, i: F.struct(
        F.lit(rule.version).alias("rule"), i.alias("nth"), F.length(x["gap"]).alias("gap"),
        F.length(x["match"]).alias("size"), F.length(x["value"]).alias("value")))
    return F.when(text.rlike(rule.pattern), sizes)


def update_ledger(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan the texts of ``docs`` that the ledger lacks; return the ledger's findings.

    ``ledger`` is a folder that needs not exist.  Only pairs of a text and a
    rule version not yet in it are scanned, then added.  Findings are blob
    (SHA-256), kind, start and end (in characters, end exclusive) under the
    given rules.  A null text counts as empty.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    blobs = docs.select(F.unhex(F.sha2(text, 256)).alias("blob"), text.alias("text")).dropDuplicates(["blob"])
    seen = _read(spark, f"{ledger}/scanned", "blob binary, rule string")
    if seen is None:
        blobs = blobs.withColumn("seen", F.array().cast("array<string>"))
    else:
        blobs = blobs.join(seen.groupBy("blob").agg(F.collect_set("rule").alias("seen")), "blob", "left").withColumn(
            "seen", F.coalesce("seen", F.array().cast("array<string>")))
    todo = F.array_except(F.array(*[F.lit(r.version) for r in rules]), F.col("seen"))
    blobs = blobs.withColumn("todo", todo).filter(F.size("todo") > 0)
    matches = F.concat(*[F.coalesce(
        F.when(F.array_contains("todo", r.version), _matches(F.col("text"), r)),
        F.array().cast("array<struct<rule:string,nth:int,gap:int,size:int,value:int>>")) for r in rules])
    run = new_output_dir(spark, "secret_scan")
    blobs.select("blob", "todo", matches.alias("matches")).write.parquet(run)
    scanned = spark.read.parquet(run)
    upto = Window.partitionBy("blob", "rule").orderBy("nth")
    end = F.sum(F.col("gap") + F.col("size")).over(upto)
    spans = scanned.select("blob", F.inline("matches")).select(
        "blob", "rule", "value", (end - F.col("size")).alias("start"), end.alias("end"))
    limits = F.create_map(*[x for r in rules for x in (F.lit(r.version), F.lit(r.min_chars))])
    spans.filter(F.col("value") >= limits[F.col("rule")]).drop("value").write.mode("append").parquet(f"{ledger}/findings")
    # Written last: a run that fails before this scans its texts again.
    scanned.select("blob", F.explode("todo").alias("rule")).write.mode("append").parquet(f"{ledger}/scanned")
    kinds = F.create_map(*[x for r in rules for x in (F.lit(r.version), F.lit(r.kind))])
    found = spark.read.schema("blob binary, rule string, start long, end long").parquet(f"{ledger}/findings")
    return found.filter(F.col("rule").isin([r.version for r in rules])).select(
        "blob", kinds[F.col("rule")].alias("kind"), "start", "end").distinct()


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The table in a folder, or None if there is no such folder."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    exists = place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)
    return spark.read.schema(schema).parquet(path) if exists else None


def find_secrets(docs: DataFrame, ledger: str | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``spans``: kind, start and end of every secret in its text,
    by start, then in the rules' order.

    Findings are joined back to every row with the text.  Without ``ledger``,
    a new one is made in the shared folder.  A text without secrets, or null,
    has an empty array.  A column of ``docs`` named spans is replaced.
    """
    found = update_ledger(docs, ledger or new_output_dir(docs.sparkSession, "secret_ledger"), rules)
    order = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.kind), F.lit(i))])
    spans = F.transform(
        F.sort_array(F.collect_list(F.struct("start", order[F.col("kind")].alias("nth"), "end", "kind"))),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    by_blob = found.groupBy(F.col("blob").alias("blob_")).agg(spans.alias("spans"))
    addressed = docs.drop("spans").withColumn("blob_", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)))
    return addressed.join(by_blob, "blob_", "left").drop("blob_").withColumn(
        "spans", F.coalesce("spans", F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")))


def redact_secrets(docs: DataFrame, ledger: str | None = None, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in its text replaced by ``mark``; overlapping
    secrets by one.  Repeated rows are redacted alike; other columns stay."""
    found = find_secrets(set_aside(docs, "text"), ledger)
    # Each span with the end of all before it: text in between is kept.
    before = F.aggregate("spans", F.array(F.lit(0).cast("long")), lambda ends, s: F.concat(
        ends, F.array(F.greatest(F.element_at(ends, -1), s["end"]))))
    rebuilt = F.transform(F.array(before), lambda ends: F.concat(
        F.array_join(F.transform("spans", lambda s, i: F.when(s["start"] < F.get(ends, i), "").otherwise(F.concat(
            F.substring(F.col("text"), (F.get(ends, i) + 1).cast("int"), (s["start"] - F.get(ends, i)).cast("int")),
            F.lit(mark)))), ""),
        F.substring(F.col("text"), (F.element_at(ends, -1) + 1).cast("int"), F.length("text"))))[0]
    found = found.withColumn("text", F.when(F.size("spans") > 0, rebuilt).otherwise(F.col("text")))
    return put_back(found, docs.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of all documents: counts by kind, and their places."""
    found = find_secrets(documents(spark, folder).select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    spans = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *[count(r.kind) for r in RULES], F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))

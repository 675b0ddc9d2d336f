"""Streaming ingest of sensor CSV lines, restartable without loss or repeats.

Lines arrive as rows of (file_name, line_no, line).  A data line needs its
file's header, which may have arrived in an earlier micro-batch, so every
batch stores the headers it sees in a header table and reads back those of
the files it touches.  Lines whose header has not arrived wait in a table of
their own and are taken up by the batch that brings the header.  Parsed rows are appended to the flow table and
malformed lines to a quarantine table.  Before appending, a batch drops the
(file, line) pairs already stored for its files, so a file delivered twice,
or a batch replayed after a crash, adds nothing.  Both tables are
partitioned by a hash bucket of the file name, so that check reads only the
buckets of the files in the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowtier.sources import capture as cap
from flowtier.sources.reports import _exists

BUCKETS = 64


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("file_name"), F.lit(BUCKETS)).cast("int").alias("_bucket")


LINE_SCHEMA = "file_name string, line_no long, line string, _bucket int"


def _stored(spark: SparkSession, path: str, schema, buckets: list[int]) -> DataFrame:
    """The buckets' rows of a table, which may be missing or without files yet."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).filter(F.col("_bucket").isin(buckets))


def ingest_batch(batch: DataFrame, out_dir: str) -> None:
    """Parse one micro-batch of lines into rows, rejects and headers."""
    spark = batch.sparkSession
    lines = batch.filter(F.col("file_name").endswith(".csv")).select("file_name", "line_no", "line")
    lines = lines.withColumn("_bucket", _bucket()).persist()
    try:
        buckets = [r["_bucket"] for r in lines.select("_bucket").distinct().collect()]  # ≤ BUCKETS
        if not buckets:
            return
        headers_path = f"{out_dir}/headers"
        new_headers = lines.filter(F.col("line_no") == 1)
        known = _stored(spark, headers_path, LINE_SCHEMA, buckets)
        files = lines.select("file_name").distinct()
        headers = known.unionByName(new_headers).join(files, "file_name", "left_semi").distinct()
        data = lines.filter(F.col("line_no") > 1)
        waiting = _stored(spark, f"{out_dir}/waiting", LINE_SCHEMA, buckets).join(
            new_headers.select("file_name").distinct(), "file_name", "left_semi")
        headerless = data.join(headers.select("file_name").distinct(), "file_name", "left_anti")
        headerless.write.mode("append").partitionBy("_bucket").parquet(f"{out_dir}/waiting")
        data = data.unionByName(waiting)
        all_lines = data.unionByName(headers).drop("_bucket")
        rows_path, rejects_path = f"{out_dir}/flows", f"{out_dir}/rejects"
        rows = cap.capture_file_ingest(all_lines).withColumn("_bucket", _bucket())
        rejects = cap.capture_rejects(all_lines).withColumn("_bucket", _bucket())
        stored = lambda path, df: _stored(spark, path, df.schema, buckets).select("file_name", "line_no")
        rows = rows.join(stored(rows_path, rows), ["file_name", "line_no"], "left_anti")
        rejects = rejects.join(stored(rejects_path, rejects), ["file_name", "line_no"], "left_anti")
        rows.write.mode("append").partitionBy("_bucket").parquet(rows_path)
        rejects.write.mode("append").partitionBy("_bucket").parquet(rejects_path)
        fresh_headers = new_headers.join(known.select("file_name"), "file_name", "left_anti")
        fresh_headers.distinct().write.mode("append").partitionBy("_bucket").parquet(headers_path)
    finally:
        lines.unpersist()


def start_capture_ingest(lines: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    return (
        lines.writeStream.foreachBatch(lambda b, _e: ingest_batch(b, out_dir))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The parsed flow rows written so far (empty when none)."""
    path = f"{out_dir}/flows"
    if not _exists(spark, path):
        return spark.createDataFrame(
            [], "file_name string, line_no long, measurements array<double>, destination_port long, label string"
        )
    return spark.read.parquet(path).drop("_bucket")

"""Stages on tables with columns of any name, and vectors of uneven length.  All texts are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from flowtier.llm import line_dedup, quality, secrets, simhash, topk

NAMES = ["kept", "hashes", "spans", "n_lines", "n_words", "others_x", "base_failed", "a.b", "blob"]
TEXT = " ".join(f"word{i}" for i in range(40))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, f"{TEXT} {i * i}\npassword = abcdef{i}23", "host", *(f"{n} {i}" for n in NAMES)) for i in range(6)]
    columns = ", ".join(f"`{n}` string" for n in NAMES)
    return spark.createDataFrame([*rows, rows[0]], f"doc_id long, text string, source string, {columns}")


@pytest.mark.parametrize("stage", [quality.apply_quality_rules, line_dedup.drop_repeated_lines, secrets.redact_secrets,
                                   simhash.keep_first_of_group])
def test_stages_keep_the_users_columns(docs, stage):
    out = stage(docs)
    assert out.columns == docs.columns and out.count() > 0
    for r in out.collect():
        assert [r[n] for n in NAMES] == [f"{n} {r['doc_id']}" for n in NAMES]


def test_only_needed_columns(docs):
    few = docs.select("text", "doc_id", "source")
    for stage in (quality.apply_quality_rules, line_dedup.drop_repeated_lines, secrets.redact_secrets):
        assert stage(few).columns == few.columns and stage(few).count() > 0


def test_short_vectors_end_in_zeros(spark):
    vectors = spark.createDataFrame([(0, [1, 2, 3]), (1, [4]), (2, []), (3, [0, 1, 1])], "vec_id long, vector array<long>")
    got = topk.search(vectors, F.col("vec_id") == 0, k=3).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(3, 5), (1, 4), (2, 0)]

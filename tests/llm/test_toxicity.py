"""The class-conditional word model against plain Python, and its held-out accuracy."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flowtier.llm import toxicity
from tests.conftest import data_root


def plain_ratio(word: str, texts: list[tuple[str, int]]) -> float:
    """log P(word | toxic) - log P(word | ordinary), step by step."""
    def steps(w):
        return [w[:n] + "~" for n in toxicity.BEGINNINGS if len(w) > n] + [w]

    used, before = [Counter(), Counter()], {}
    for text, toxic in texts:
        for w in toxicity.WORDS.findall(text.lower()):
            for a, b in zip(["", *steps(w)], [*steps(w), None]):
                used[toxic][a] += 1
                if b:
                    before[b] = a
    words = {w for text, _ in texts for w in toxicity.WORDS.findall(text.lower())}
    led_to = Counter(s for w in words for s in ["", *steps(w)])
    at, ratio = "", 0.0
    for s in steps(word):
        p = []
        for c in (0, 1):
            following = sum(1 for b, a in before.items() if a == at and used[c][b])
            spare = (toxicity.DISCOUNT * following + 1) / (used[c][at] + 1)
            p.append(max(used[c][s] - toxicity.DISCOUNT, 0) / (used[c][at] + 1)
                     + spare * max(led_to[s], 1) / (led_to[at] + 1))
        ratio += math.log(p[1] / p[0])
        if s not in led_to:
            break
        at = s
    return ratio


def test_word_ratios_equal_plain_python(spark):
    # Sentences made up for the test.
    texts = [("a rotten rottenness of Rottenly things", 1), ("rotten rotten fool", 1), ("a kind and kindly thing", 0),
             ("things of a kind", 0), ("", 0), (None, 1), ("rottweiler", 0)]
    rows = spark.createDataFrame([(t, c, i % 2) for i, (t, c) in enumerate(texts)], "text string, toxic int, fold int")
    words = ["a", "rotten", "rottenest", "rottennessless", "kindness", "kind", "unheard", "things", "rottweiler"]
    docs = spark.createDataFrame([(w, w) for w in words], "doc_id string, text string")
    found = toxicity.evidence(docs, toxicity.train(rows)).collect()
    assert len(found) == len(words)
    for model, known in (("full", texts), ("trial", texts[::2])):
        for r in found:
            assert r[model][0] == pytest.approx(plain_ratio(r["doc_id"], [(t or "", c) for t, c in known]), abs=1e-5), (model, r)


def test_toxic_documents_are_found_among_held_out_ones(spark):
    folder = os.path.join(data_root(), "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    n = toxicity.document_toxicity(spark, folder).filter("held_out").join(labels, "doc_id").agg(
        F.count_if(F.expr("toxic = 1")).alias("toxic"), F.count_if(F.expr("toxic = 1 and predicted = 1")).alias("found"),
        F.count_if(F.expr("toxic = 0")).alias("ordinary"), F.count_if(F.expr("toxic = 0 and predicted = 1")).alias("wrong")).first()
    assert n["found"] >= 0.9 * n["toxic"] and n["wrong"] <= 0.02 * n["ordinary"]

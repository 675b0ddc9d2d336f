"""Text operators on small tables, against plain Python.  All texts are made up for the tests."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flowtier.llm import (
    bpe, components, licenses, line_dedup, packing, quality, secrets, simhash, substrings, topk, toxicity)

LONG = " ".join(f"word{i % 997}" for i in range(30_000))
PROSE = " ".join(f"item{i * i % 91}x{i}" for i in range(60))
TEXTS = [
    None, "", " \n\t", "One", PROSE, PROSE, PROSE.replace("item9x3", "other"), LONG, "a  b\n\n c <|endoftext|> d'll 漢字 😀 é ",
    "same line here\nsecond line here\nthird line here\nunique a", "unique b\nsame line here\nsecond line here\n\nthird line here",
    "xyz " * 200, f"{PROSE}\n{PROSE}",
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, start string, spans string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, "host", None, "clash", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "no id at all", "en", None, 3, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_ids_equal_those_of_the_tokenizers_library(docs, nothing):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(bpe.default_tokenizer())
    encoded = bpe.encode(docs)
    ids, texts = by_id(encoded), by_id(bpe.decode(encoded))
    for i, text in enumerate(TEXTS):
        assert list(ids[i]["ids"]) == reference.encode(text or "", add_special_tokens=False).ids
        assert texts[i]["text"] == (text or "")
    assert bpe.decode(bpe.encode(nothing)).count() == 0


def test_pieces_fill_sequences_without_gaps(docs, nothing):
    rows = packing.pack_documents(docs, capacity=64).collect()
    places = {}
    for r in rows:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in places.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 64
    assert len(places) <= -(-sum(r["length"] for r in rows) // 64) + 1
    assert by_id(bpe.encode(docs))[7]["ids"][:3] != [] and packing.pack_documents(nothing).count() == 0


def test_packed_pieces_hold_the_documents_tokens(docs):
    whole = {}
    for r in sorted(packing.pack_documents(docs, capacity=64).collect(), key=lambda r: r["piece"]):
        assert len(r["ids"]) == r["length"] and zlib.crc32(np.array(r["ids"], "<u4")) == r["ids_crc32"]
        whole.setdefault(r["doc_id"], []).extend(r["ids"])
    assert whole == {i: [*r["ids"], 2] for i, r in by_id(bpe.encode(docs)).items()}


def test_partitions_exchange_pieces(spark):
    sizes = spark.range(3000).select(F.col("id").alias("doc_id"), (F.pmod(F.xxhash64("id"), F.lit(60)) + 1).alias("length"))
    rows = packing.pack(sizes, 1024, items_per_task=300).toPandas()
    assert len(rows) == 3000 and rows.groupby("sequence_id").length.sum().max() <= 1024
    alone = packing.pack(sizes, 1024, items_per_task=300, rounds=0).select("sequence_id").distinct().count()
    assert packing.fewest_sequences(rows.length.to_numpy(), 1024) == rows.sequence_id.nunique() < alone


def test_bound_never_exceeds_the_best_packing():
    lengths = np.array([6, 6, 6, 5, 5, 5])
    assert packing.fewest_sequences(lengths, 10) == 5  # only two of length 5 share one: 3 + 2
    assert packing.best_fit_decreasing(lengths, 10)[0].max() + 1 == 5


def test_components_of_a_long_chain(spark):
    chain = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    labels = components.connected_components(chain.union(spark.createDataFrame([(900, 901)], "a long, b long"))).collect()
    groups = Counter(r["component"] for r in labels)
    assert sorted(groups.values()) == [2, 201]
    assert components.connected_components(chain.limit(0)).count() == 0


def _fingerprint(text):
    import xxhash

    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or [" ".join(words)][:len(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_follow_links(docs, nothing):
    rows = by_id(simhash.near_duplicates(docs))
    prints = {i: _fingerprint(t) for i, t in enumerate(TEXTS)}
    for i, value in prints.items():
        assert rows[i]["fingerprint"] % (1 << 64) == value
        reach = {i}
        while more := {k for k, v in prints.items() if any((v ^ prints[r]).bit_count() <= 4 for r in reach)} - reach:
            reach |= more
        assert rows[i]["component_id"] == min(reach)
    assert simhash.near_duplicates(nothing).count() == 0


def test_close_fingerprints_in_crowded_lists(spark):
    rng = np.random.default_rng(5)
    seeds = rng.integers(-2**63, 2**63 - 1, 12)
    values = {int(s) ^ int(sum(1 << int(b) for b in rng.integers(0, 62, rng.integers(0, 5)))) for s in seeds for _ in range(60)}
    found = {r["fingerprint"]: r["component"] for r in simhash.link_fingerprints(
        spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()}
    for a in values:
        for b in values:
            if a != b and ((a ^ b) % (1 << 64)).bit_count() <= 4:
                assert found[a] == found[b]
    assert len(set(found.values())) >= 12


def test_text_counts(docs, nothing):
    rows = by_id(quality.judge(docs))
    word = re.compile(r"[^\x20\x09-\x0D]+")
    for i, text in enumerate(TEXTS):
        words = word.findall(text or "")
        lines = [x for x in (text or "").split("\n") if word.search(x)]
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        seen = Counter(windows)
        repeated = len({k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(8)})
        r = rows[i]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), repeated)
        assert r["base_failed"] == (len(words) < 20 or 100 * repeated > 30 * len(words))
    assert len(rows) == len(TEXTS) + 1 and quality.apply_quality_rules(nothing).count() == 0


def test_lines_that_fill_a_host_go(spark):
    own = lambda i: "\n".join(f"{w}{i} " * 12 for w in ("alpha", "beta", "gamma"))
    letters = lambda i: "".join(chr(97 + int(d)) for d in str(i))
    rows = [(i, f"Menu and footer\n{own(letters(i))}", "a") for i in range(30)]
    rows += [(50 + i, "Menu and footer " * 12 + f"\n{letters(i)}", "b") for i in range(30)]
    kept = by_id(quality.apply_quality_rules(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), max_repeat_pct=100))
    assert set(kept) == set(range(30))
    assert kept[3]["text"] == own("d")


def test_hosts_with_several_long_shared_lines(spark):
    letters = lambda i: "".join(chr(97 + int(d)) for d in str(i))
    shared = "Home and news\n" + "This notice stands on every page " * 9 + "\n" + "So does this footer " * 9
    copy = "\n".join(f"{w} " * 12 for w in ("alpha", "beta", "gamma"))
    rows = [(i, f"{shared}\nabout {letters(i)}", "a") for i in range(30)]
    rows += [(50 + i, f"{shared}\n" + f"own{letters(i)} " * 300, "a") for i in range(30)]
    rows += [(100 + i, copy, "b") for i in range(30)]
    kept = by_id(quality.apply_quality_rules(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), max_repeat_pct=100))
    assert set(kept) == {*range(50, 80), *range(100, 130)}
    assert kept[53]["text"] == "ownd " * 300 and kept[103]["text"] == copy


def test_repeated_runs_of_lines(docs, nothing):
    rows = by_id(line_dedup.remove_repeated_runs(docs))
    assert rows[9]["text"] == TEXTS[9] and rows[10]["text"] == "unique b"
    assert rows[10]["n_lines"] == 5 and rows[10]["n_removed_lines"] == 4 and rows[0]["text"] is None
    assert line_dedup.remove_repeated_runs(nothing).count() == 0


def test_long_passages_on_few_lines(spark):
    one = " ".join(f"long{i}" for i in range(51))
    two = "\n".join(" ".join(f"{w}{i}" for i in range(26)) for w in ("upper", "lower"))
    texts = [f"first\n{one}\nlast", f"other\n{one}\nend", one, f"a\n{two}\nb", f"c\n{two}\nd", f"first\n{two[:200]}",
             f"x\ny\nz\n{one}\nv\nw", f"x\ny\nz\n{one}\nv\nw\nq"]
    rows = by_id(line_dedup.remove_repeated_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [rows[i]["text"] for i in range(8)] == [texts[0], "other\nend", "", texts[3], "c\nd", texts[5], "x\ny\nz\nv\nw", "q"]
    assert [rows[i]["n_removed_lines"] for i in range(8)] == [0, 1, 1, 0, 2, 0, 1, 6]


KEY = "AKIA" + "B2" * 9  # made up


def test_secrets_and_their_places(spark, docs, nothing, tmp_path):
    texts = [f"é token = 'abcdef12' and {KEY}", "secret=ab password:longenough", "0123456789abcdef01234567", "none", None]
    rows = spark.createDataFrame(list(enumerate(texts)) + [(9, texts[0])], "doc_id long, text string")
    ledger = f"file://{tmp_path}/ledger"
    first = by_id(secrets.find_secrets(rows, ledger))
    places = {i: [tuple(s) for s in r["spans"]] for i, r in first.items()}
    assert places == {0: [("assign", 2, 19), ("access", 25, 47)], 1: [("assign", 10, 29)], 2: [("hex", 0, 24)], 3: [], 4: [],
                      9: [("assign", 2, 19), ("access", 25, 47)]}
    scans = lambda: spark.read.parquet(f"{ledger}/scanned").count()
    before = scans()
    again = rows.union(spark.createDataFrame([(10, "passwd=another1")], rows.schema))
    assert len(by_id(secrets.find_secrets(again, ledger))[10]["spans"]) == 1
    assert scans() == before + len(secrets.RULES)
    assert by_id(secrets.redact_secrets(rows))[0]["text"] == "é [SECRET]' and [SECRET]"
    assert secrets.find_secrets(docs).count() == docs.count() and secrets.find_secrets(nothing).count() == 0


def test_repeated_strings_go_byte_by_byte(docs, nothing):
    rows = by_id(substrings.remove_repeated_strings(docs))
    seen = set()
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(data[k:k + 100])
        assert rows[i]["kept"] == bytes(b for b, g in zip(data, gone) if not g)
    assert len(rows) == len(TEXTS) + 1 and substrings.remove_repeated_strings(nothing).count() == 0


def test_best_vectors_with_ties(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(-3, 4, (400, 8))
    x[100:200] = x[0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, vector array<long>")
    found = topk.search(df, F.col("vec_id") % 20 == 0, k=7, block=90, query_block=8).toPandas()
    for q in range(0, 400, 20):
        order = sorted((-int(x[i] @ x[q]), i) for i in range(400) if i != q)[:7]
        assert found[found.query_id == q].sort_values("rank")[["score", "vec_id"]].to_numpy().tolist() == [[-s, i] for s, i in order]
    assert topk.search(df.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_toxicity_on_held_out_documents(spark, docs, nothing):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(1500):
        words = [f"w{rng.integers(300):03d}" for _ in range(60)]
        if i % 5 == 0:
            words[7] = words[31] = "scoundrel"
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = toxicity.score_toxicity(data.select("doc_id", "text"), data.select("doc_id", "toxic")).toPandas().set_index("doc_id")
    held = got[got.held_out]
    assert (got.held_out == [zlib.crc32(str(i).encode()) % 4 == 2 for i in got.index]).all()
    assert (held.predicted == (held.index % 5 == 0)).mean() > 0.97
    labels = data.select("doc_id", "toxic").limit(0)
    assert toxicity.score_toxicity(docs, labels).filter("score between 0 and 1").count() == docs.count()
    assert toxicity.score_toxicity(nothing, labels).count() == 0


def test_licences_are_named(spark, nothing):
    texts = ["Intro.\nReleased under the MIT license. More text follows here.", "Nothing of that kind.", None,
             "He has a driving license since last year.", "This work is licensed under the GNU General Public License, version 3."]
    found = [(r["doc_id"], r["paragraph"], r["family"]) for r in licenses.find_licenses(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).filter("family != 'unknown'").collect()]
    assert sorted(found) == [(0, 1, "mit"), (4, 0, "gpl-3.0")]
    assert licenses.find_licenses(nothing).count() == 0


def test_notices_in_other_words(spark):
    known = {
        "Distributed under the GPLv3.": "gpl-3.0", "Available under CC BY-SA 4.0.": "cc-by-sa", "Available under CC BY 4.0.": "cc-by",
        "Dedicated to the public domain under CC0 1.0.": "cc0-1.0", "Distributed under the MPL 2.0.": "mpl-2.0",
        "Published under Apache 2.0.": "apache-2.0", "Distributed under BSD 3-Clause.": "bsd"}
    other = ["Distributed under the EPL 2.0.", "Available under the LGPLv3.", "Distributed under the EUPL."]
    ordinary = ["He met two friends from MIT in the park.", "An Apache helicopter flew over the town.", "DER HUND GEHT MIT DEM MANN."]
    texts = [*known, *other, *ordinary]
    assert not set(texts) & {n for notices in licenses.NOTICES.values() for n in notices}
    found = {texts[r["doc_id"]]: r["family"] for r in licenses.find_licenses(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found == known | dict.fromkeys(other, "unknown")


def test_every_notice_has_a_cue():
    assert all(re.search(licenses.CUES, n) for f, notices in licenses.NOTICES.items() if f != "none" for n in notices
               if not n.startswith("This program is free"))


def test_pipeline_runs_on_odd_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    packed = corpus_pipeline.run(spark, folder)
    assert packed.count() > 0 and packed.filter("size(ids) = length").count() == packed.count()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 1024").count() == 0

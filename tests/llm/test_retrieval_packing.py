"""Packing with lexical neighbours.  All texts are made up for the tests."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from flowtier.llm import retrieval_packing as packing
from flowtier.llm import word_tokens
from flowtier.llm.word_tokens import default_tokenizer, load

LONG = " ".join(f"word{i % 997}" for i in range(9_000))
TOPICS = [["river", "boat", "water", "bridge"], ["engine", "wheel", "brake", "motor"], ["bread", "flour", "oven", "yeast"]]
TEXTS = [None, "", " \n\t", "One", LONG, LONG, "ΑΣ İß é <|endoftext|> 漢字😀 d'll 123\x00x", "same text", "same text",
         *(" ".join([t[i % 4], t[i % 3], "the", str(i % 2)] * 5) for i in range(40) for t in TOPICS)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", None) for i, t in enumerate(TEXTS)] + [(None, "no id", None, 1), (None, "no id", None, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, start int").repartition(4)


def test_ids_equal_those_of_the_tokenizers_library():
    words = load(default_tokenizer())
    for text in TEXTS:
        assert list(words.encode(text or "")) == words.library.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("at_once", [40, 32_000_000])
def test_texts_encoded_together_keep_their_own_ids(monkeypatch, at_once):
    monkeypatch.setattr(word_tokens, "AT_ONCE", at_once)
    words = load(default_tokenizer())
    texts = [*TEXTS, "x" * 100, "a  b\n", None]
    found = [ids.tolist() for ids in words.encode_all(pa.array(["left out", *texts])[1:])]
    assert found == [words.library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert list(words.encode_all(pa.array([], pa.string()))) == []


def test_each_different_word_is_encoded_once(monkeypatch):
    words = load(default_tokenizer())
    seen, find = [], words._words
    monkeypatch.setattr(words, "_words", lambda listed: seen.extend(listed.to_pylist()) or find(listed))
    list(words.encode_all(pa.array(["same words here", "here same", "words\nwords"])))
    assert sorted(seen) == ["here", "same", "words"]


@pytest.mark.parametrize("window", [64, 4096])
def test_every_token_lies_in_one_piece_of_a_full_window(docs, window):
    words = load(default_tokenizer())
    whole, sequences = {}, {}
    for r in sorted(packing.pack_with_neighbours(docs, window).collect(), key=lambda r: r["start"]):
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        assert zlib.crc32(np.array(r["ids"], "<u4")) == r["ids_crc32"] and len(r["ids"]) == r["length"]
        if r["doc_id"] is not None:
            assert len(whole.setdefault(r["doc_id"], [])) == r["start"]
            whole[r["doc_id"]] += r["ids"]
    assert whole == {i: [*words.encode(t or "").tolist(), 2] for i, t in enumerate(TEXTS)}
    for pieces in sequences.values():
        pieces.sort()
        total = sum(n for _, n in pieces)
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert total == window or total < window and total & (total - 1) == 0


def test_scores_equal_the_formula(docs):
    words = load(default_tokenizer())
    texts = [[*words.encode(t or "").tolist(), 2] for t in TEXTS[6:30]]
    passages = packing._passages(docs.filter("doc_id between 6 and 29"), 4096, 2, default_tokenizer())
    statistics = packing.Statistics(passages, default_tokenizer())
    shard = packing.Shard([np.array(t) for t in texts], statistics)
    holding = Counter(w for t in texts for w in set(t))
    mean = sum(map(len, texts)) / len(texts)
    for seed in texts:
        expected = [sum(math.log(1 + (len(texts) - holding[w] + 0.5) / (holding[w] + 0.5)) * t.count(w) * 2.2
                        / (t.count(w) + 1.2 * (0.25 + 0.75 * len(t) / mean)) for w in set(seed)) for t in texts]
        assert np.allclose(shard.scores(np.array(seed)), expected)


def test_windows_hold_texts_of_one_topic(docs):
    path = default_tokenizer()
    passages = packing._passages(docs.filter("doc_id >= 9"), 4096, 2, path)
    rows = [(r["doc_id"], np.frombuffer(r["tokens"], load(path).type)) for r in passages.collect()]
    windows = list(packing.fill_windows(rows, 128, packing.Statistics(passages, path)))
    mixed = sum(len({(key - 9) % 3 for key, *_ in w}) > 1 for w in windows)
    assert len(windows) >= 20 and mixed <= 4


def test_small_shards_lose_nothing(docs):
    passages = packing._passages(docs, 50, 2, default_tokenizer())
    statistics = packing.Statistics(passages, default_tokenizer())
    rows = [(i, np.full(1 + i * 7 % 49, i % 5)) for i in range(500)]
    windows = list(packing.fill_windows(rows, 50, statistics, shard=8))
    found = Counter()
    for pieces in windows:
        for key, _, tokens in pieces:
            found[key] += len(tokens)
    assert found == {i: len(t) for i, t in rows} and sum(sum(len(t) for *_, t in w) != 50 for w in windows) <= 6


def test_empty_table(docs):
    assert packing.pack_with_neighbours(docs.limit(0)).count() == 0

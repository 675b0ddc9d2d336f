"""Fill-in-the-middle texts against plain Python.  All texts are made up for the tests."""

import hashlib
import re

import pytest

from flowtier.llm import fill_in_middle

TEXTS = [None, "", "\n", "\n\n\n", "one line", "a\nb", "a\nb\n", "é\n漢字\n😀 x\n\n" * 40, "has <S> in it\nx",
         "ends <", "P> starts\ny", "".join(f"line {i}\n" for i in range(90_000)), "x" * 3_000_000 + "\nend"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i + 100 * k, t, "mine", "kept") for k in range(6) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "no\nid", None, None), (None, "no\nid", None, None)],
                                 "doc_id long, text string, Form string, lang string").repartition(3)


def expected(doc_id, text, moved=100, spm=50):
    """Output, form, lines, prefix and middle characters of one text."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= moved:
        return text, "plain", len(lines), None, None
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < spm:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", len(lines), len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", len(lines), len(prefix), len(middle)


@pytest.mark.parametrize("moved,spm", [(100, 50), (60, 0), (0, 50)])
def test_output_equals_plain_python(docs, moved, spm):
    rows = fill_in_middle.rearrange(docs, moved_percent=moved, spm_percent=spm).collect()
    assert len(rows) == 6 * len(TEXTS) + 2
    for r in rows:
        text = TEXTS[r["doc_id"] % 100] if r["doc_id"] is not None else "no\nid"
        got = r["text"], r["form"], r["n_lines"], r["prefix_chars"], r["middle_chars"]
        assert got == expected(r["doc_id"], text, moved, spm)


def test_texts_are_restored_and_columns_kept(docs):
    out = fill_in_middle.restore(fill_in_middle.rearrange(docs))
    assert sorted(out.columns) == sorted(["doc_id", "text", "lang", *fill_in_middle.ADDED.names])
    for r in out.collect():
        assert r["text"] == ((TEXTS[r["doc_id"] % 100] or "") if r["doc_id"] is not None else "no\nid")


def test_stored_documents(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = fill_in_middle.middle_last_texts(spark, str(tmp_path)).collect()
    for r in (r for r in rows if r["doc_id"] is not None):
        text = TEXTS[r["doc_id"] % 100]
        output, form, n, prefix, middle = expected(r["doc_id"], text)
        assert r.asDict() == {
            "doc_id": r["doc_id"], "n": n, "form": form, "prefix_chars": prefix, "middle_chars": middle,
            "output_sha256": hashlib.sha256(output.encode()).hexdigest(),
            "restored_sha256": hashlib.sha256((text or "").encode()).hexdigest()}


def test_empty_table(docs):
    assert fill_in_middle.restore(fill_in_middle.rearrange(docs.limit(0))).count() == 0

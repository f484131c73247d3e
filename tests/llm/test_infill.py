"""Rearranged texts follow the cuts, and rebuilding gives the exact text."""

from __future__ import annotations

import hashlib
import random

from incimart.llm.infill import document_infill, frames_of, read_frame, rearrange, restore, select, sha256_of, to_text, with_infill
from llm.helpers import ODD_TEXTS, documents, table_texts


def _text(frames):
    return "".join(map(read_frame, frames))


def _plain(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    p, m, s = text[:a], text[a:b], text[b:]
    return ("spm", a, b - a, f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < 20 else ("psm", a, b - a, f"<P>{p}<S>{s}<M>{m}")


def test_frames_are_selected_and_moved_whole():
    rng = random.Random(1)
    text = "".join(rng.choice("aé日🙂<PSM>\n") for _ in range(1000)).replace("<P>", "").replace("<S>", "").replace("<M>", "")
    frames = frames_of([text], size=64)
    assert _text(frames) == text and frames[-1]["end"] == len(text) and sha256_of(frames) == hashlib.sha256(text.encode()).hexdigest()
    for _ in range(200):
        a, b = sorted(rng.randrange(len(text) + 1) for _ in range(2))
        parts = list(select(frames, a, b))
        assert _text(frames_of(parts)) == text[a:b]
        assert sum(isinstance(p, str) for p in parts) <= 2
        for form, want in (("psm", f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"), ("spm", f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"), ("plain", text)):
            made = rearrange(frames, form, a, b)
            assert _text(made) == want and _text(restore(made, form)) == text
            # Marks may also lie across frames.
            assert _text(restore(frames_of([want], size=2), form)) == text


def test_rows_match_plain_cutting(spark, odd):
    texts = ODD_TEXTS + ["has <M> inside", "<P", "S>", "ab" * 200_000] + table_texts(spark, odd)
    df = with_infill(documents(spark, texts, form="taken", frames=1, infill="replaced"))
    assert df.columns == ["doc_id", "text", "lang", "source", "n_chars", "form", "frames", "infill"]
    rows = df.select("doc_id", "text", "frames", "infill.form", "infill.n", "infill.prefix_chars", "infill.middle_chars", to_text("infill.output").alias("made")).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert r.text == texts[r.doc_id] and r.n == len(r.text or "") and r.frames == 1
        assert (r.form, r.prefix_chars, r.middle_chars, r.made) == _plain(r.doc_id, r.text)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_query_rebuilds_every_text(spark, odd):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    rows = document_infill(spark, odd).collect()
    assert {r.doc_id for r in rows} == set(docs)
    for r in rows:
        assert r.restored_sha256 == hashlib.sha256(docs[r.doc_id].encode()).hexdigest()
        assert r.output_sha256 == hashlib.sha256(_plain(r.doc_id, docs[r.doc_id])[3].encode()).hexdigest()


def test_null_id_and_empty_table(spark):
    df = spark.createDataFrame([(None, "some text"), (None, None)], "doc_id long, text string")
    assert sorted(r.n for r in with_infill(df).select("infill.n").collect()) == [0, 9]
    assert with_infill(df.limit(0)).count() == 0 and with_infill(df.select("text", "doc_id").limit(1)).columns == ["text", "doc_id", "infill"]

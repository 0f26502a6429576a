"""The corpus jobs and the pipeline on small made-up tables, with nulls and repeated keys."""

import hashlib
import random
import tempfile
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from restock.llm import decontamination, queries, token_files

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, n=40):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def folder(spark, **tables):
    path = tempfile.mkdtemp(prefix="corpus-")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def documents(texts):
    return [(i, t, "en", "web", None if t is None else len(t)) for i, t in enumerate(texts)], DOCS


def test_archived_pages_keep_every_payload(spark):
    same, other, small = "x" * 200, "y" * 300, "z" * 10
    pages = [(1, same), (2, same), (2, other), (None, same), (3, None), (4, small), (5, small), (6, same)]
    path = folder(spark, pages=([(i, "http://a", h) for i, h in pages], "page_id long, url string, html string"))
    rows = queries.archived_pages(spark, path).collect()
    digest = lambda t: hashlib.sha256((t or "").encode()).hexdigest()
    expected = [(i, len(h or ""), digest(h), "revisit" if h == same and i in (2, 6) else "response", 1 if h == same and i in (2, 6) else None)
                for i, h in pages]
    assert sorted(map(tuple, rows), key=repr) == sorted(expected, key=repr)


def test_token_file_index(spark):
    texts = [None, "", "a b", words(1, 900), "日本 x"]
    path = folder(spark, documents=documents(texts))
    library, start = Tokenizer.from_str(token_files.read_tokenizer()), 0
    for row, text in zip(sorted(queries.token_file_index(spark, path).collect()), texts, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_a_short_benchmark_item_is_no_evidence(spark):
    leak = words(2, 20)
    docs = spark.createDataFrame(*documents([f"the {words(3)}", f"the {words(4)} {leak} end", "the", None]))
    path = folder(spark, benchmark=([(1, "the"), (2, leak), (3, None)], "item_id long, text string"))
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, path)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]
    found = decontamination.benchmark_overlaps(docs, spark.read.parquet(f"{path}/benchmark.parquet"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 1), (1, 1), (1, 2), (2, 1)]


def test_near_duplicates_leave_one_of_each_group(spark):
    text = words(5, 80)
    docs = spark.createDataFrame(*documents([text, text, text + " new", words(6), None, None, ""]))
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [0, 3, 4, 5, 6]


def test_personal_data_is_hidden_under_a_key(spark, monkeypatch):
    docs = spark.createDataFrame(*documents([f"call 212-555-0199 or mail made.up@example.com {words(7)}", None]))
    hidden = lambda: [r.text for r in corpus_pipeline.hide_personal_data(spark, docs, "").orderBy("doc_id").collect()]
    monkeypatch.setenv("PSEUDONYM_SECRET", "made up for the test")
    first = hidden()
    assert "212-555-0199" not in first[0] and "made.up" not in first[0] and first[1] is None
    assert hidden() == first
    monkeypatch.delenv("PSEUDONYM_SECRET")
    assert len({queries.pseudonym_secret() for _ in range(3)}) == 3


@pytest.fixture(scope="module")
def corpus(spark):
    insult = "you are a stupid awful idiot "
    texts = [insult * 3 + words(i, 10) if i % 4 == 0 else words(i, 30) for i in range(200)]
    leak = words(900, 20)
    texts += [texts[1], f"{words(901)} {leak}", "Born 1990-05-17. " + words(902)]
    return folder(spark, documents=documents(texts), benchmark=([(1, leak)], "item_id long, text string"),
                  labels=([(i, 1, int(i % 4 == 0)) for i in range(160)], "doc_id long, quality int, toxic int"))


def test_every_stage_takes_effect(spark, corpus):
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, corpus).collect()}
    clean = {i for i in range(200) if i % 4}
    assert rows.keys() == clean | {202}
    assert "1990-05-17" not in rows[202].text and "token_ids" in rows[202].asDict()
    assert all(len(r.token_ids) > 0 for r in rows.values())


def test_toxicity_of_held_out_documents(spark, corpus):
    rows = queries.toxicity_scores(spark, corpus).collect()
    held = [r for r in rows if r.held_out and r.doc_id < 200]
    assert len(held) > 20 and all(r.predicted == (r.doc_id % 4 == 0) for r in held)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)


def test_texts_under_one_key_lose_nothing_to_each_other(spark):
    first, second, third = words(20, 30), words(21, 30), words(22, 30)
    rows = [(1, first), (2, f"{second} {first}"), (2, f"{third} {second}"), (3, first), (3, first), (4, third)]
    docs = [(i, t, None, None, None) for i, t in rows]
    found = queries.documents_without_repeats(spark, folder(spark, documents=(docs, DOCS))).collect()
    assert sorted((r.doc_id, r.n_removed) for r in found) == sorted(
        (i, len(t) if i == 3 else 0) for i, t in rows)

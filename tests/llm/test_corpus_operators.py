"""Corpus operators against brute force, exact round trips and library results on small made-up rows."""

import gzip
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from restock.llm import (bpe, decontamination, exact_search, language, near_duplicates, pseudonyms, repeated_passages,
                         token_files, toxicity, web_archives)

TEXT = "doc_id long, text string, id string, n long"
# Null, empty, blank and one-word texts, a text without blanks, and a long one.
ODD = [None, "", " \n ", "word", "é" * 3000, "a b " * 5000]


def table(spark, texts, first=0):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i + first, t, None, None) for i, t in enumerate(texts)], TEXT)


def sentences(seed, n, words=30, vocabulary=400):
    rng = random.Random(seed)
    return [" ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words)) for _ in range(n)]


@pytest.mark.parametrize("index_bytes", [2 << 20, 150])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, index_bytes):
    monkeypatch.setattr(repeated_passages, "INDEX_BYTES", index_bytes)
    base = sentences(1, 12)
    texts = [*base, base[0] + " new end", "Start ünique " + base[1][20:110] + base[2], base[3], *ODD, "a b " * 40, "é" * 60]
    seen, expected = set(), {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        own = [data[a:a + 50] for a in range(len(data) - 49)]
        gone = bytearray(len(data))
        for a, w in enumerate(own):
            if w in seen:
                gone[a:a + 50] = b"\1" * 50
        seen.update(own)
        expected[i] = (bytes(c for c, g in zip(data, gone) if not g), len([r for r in bytes(gone).split(b"\0") if r]))
    rows = repeated_passages.remove_repeats(table(spark, texts)).collect()
    assert {r.doc_id: (bytes(r.kept), len(r.removed)) for r in rows} == expected


def test_copies_are_compared_once(spark, monkeypatch):
    held, write = [], repeated_passages.stored

    def noted(df):
        held.append(write(df))
        return held[-1]

    monkeypatch.setattr(repeated_passages, "stored", noted)
    text, other = sentences(21, 2)
    texts = [text] * 200 + [text[:70] + other]
    rows = {r.doc_id: bytes(r.kept) for r in repeated_passages.remove_repeats(table(spark, texts)).collect()}
    assert rows[0] == text.encode() and rows[200] == other.encode() and not any(rows[i] for i in range(1, 200))
    compared = [t for t in held if "piece" in t.columns]
    assert len(compared) == 1 and {r.id for r in compared[0].select("id").distinct().collect()} == {0, 200}


def test_short_common_strings_bring_no_passages_together(spark, monkeypatch):
    held, write = [], repeated_passages.stored
    monkeypatch.setattr(repeated_passages, "stored", lambda df: held.append(write(df)) or held[-1])
    # Made-up texts that have 20 bytes in common, as any two long texts may.
    texts = [f"{a} upon a time there {b}" for a, b in zip(sentences(31, 40), sentences(32, 40))]
    rows = repeated_passages.remove_repeats(table(spark, texts)).collect()
    assert {r.doc_id: bytes(r.kept).decode() for r in rows} == dict(enumerate(texts))
    assert [t.count() for t in held if "piece" in t.columns] == [0]


def test_equal_prefixes_of_random_bytes():
    rng = np.random.default_rng(5)
    text = np.append(rng.choice(np.array([65, 66, 200], np.uint8), 600), 255).astype(np.uint8)
    group = repeated_passages.equal_prefixes(text, 6)
    data = text.tobytes()
    for a, b in itertools.combinations(range(0, 590, 7), 2):
        assert (group[a] == group[b]) == (data[a:a + 6] == data[b:b + 6])


def test_meetings_hold_a_bounded_number_of_short_sets(spark):
    members = spark.range(9000).selectExpr("id", "10L n", "0L component")
    meetings = near_duplicates._meetings(members, 80).groupBy("meeting", "side").count().collect()
    held = {}
    for r in meetings:
        held[r.meeting] = held.get(r.meeting, 0) + r["count"]
    assert max(held.values()) < 2.3 * near_duplicates.BLOCK_SETS
    # Five blocks meet themselves and each other.
    assert len(held) == 15


@pytest.mark.parametrize("block, most", [(250_000, 2_000), (300, 2_000), (250_000, 4)])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block, most):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", most)
    rng, base, texts = random.Random(2), sentences(3, 3, 80), list(ODD)
    for b in base:
        for _ in range(15):
            words = b.split()
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = "new"
            texts.append(" ".join(words).upper() if rng.random() < 0.3 else " ".join(words))
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    label = list(range(len(texts)))
    for _ in texts:
        for i, j in itertools.combinations(range(len(texts)), 2):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                label[i] = label[j] = min(label[i], label[j])
    rows = near_duplicates.near_duplicates(table(spark, texts), 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, label))}


def test_toxicity_learns_insults_and_ignores_groups(spark):
    # Made-up training sentences: insults are toxic, and one group is named more often in toxic ones.
    rng, rows = random.Random(4), []
    for i in range(400):
        toxic = i % 4 == 0
        group = rng.choice(["women", "women", "women", "men"] if toxic else ["men", "men", "men", "women"])
        rows.append((i, f"{group} are {'awful scum' if toxic else 'good people'} {rng.randrange(50)}", int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, docs)
    free = toxicity.fit(docs, docs, swap_penalty=0.0)
    gap = lambda m: abs(m.weights["women"] - m.weights["men"])
    assert gap(model) < 0.1 * gap(free)
    scores = {r.doc_id: r.toxicity for r in toxicity.score(table(spark, ["they are awful scum", "good people", *ODD]), model).collect()}
    assert scores[0] > 0.5 > scores[1] and len(scores) == 8 and all(0 <= s < 0.5 for i, s in scores.items() if i)
    assert toxicity.fit(docs.limit(0), docs.limit(0)).score("scum") == 0


def test_exact_search_with_ties_and_sparse_vectors(spark):
    rng = np.random.default_rng(6)
    vectors = [rng.integers(-3, 4, 8).tolist() for _ in range(300)] + [None, [1, None], [], [2] * 3]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, vector array<long>")
    valid = {i: v for i, v in enumerate(vectors) if v is not None and None not in v}
    expected = set()
    for q in (i for i in valid if i % 50 == 0 or i == 303):
        order = sorted((-sum(a * b for a, b in zip(valid[q], v)), i) for i, v in valid.items() if i != q)[:4]
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(order)}
    found = exact_search.top_k(rows, rows.where("vec_id % 50 = 0 or vec_id = 303"), 4)
    assert set(map(tuple, found.collect())) == expected


def test_web_archives_round_trip_and_revisits(spark, scratch):
    html = ["x" * 99, "x" * 99, "y" * 100, "ü" * 60, "y" * 100, None, "", "y" * 100, "ü" * 60]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://a/ {i}\r\n", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    path = f"{scratch}/archive-{random.getrandbits(60)}"
    web_archives.write_archives(pages, path, "2024-01-01T00:00:00Z")
    found = {}
    for r in web_archives.read_archives(spark, path).collect():
        assert r.gap is None
        page = int(re.search(r"(\d+)>", r.headers["warc-record-id"])[1])
        found[page] = (r.headers["warc-type"], r.headers.get("warc-refers-to"), bytes(r.payload).decode())
    first = {4: 2, 7: 2, 8: 3}
    assert found == {i: ("revisit", f"<urn:page:{first[i]}>", "") if i in first else ("response", None, h or "")
                     for i, h in enumerate(html)}


def test_salvage_recovers_later_records_and_logs_gaps():
    # Deliberately corrupted archives, made up for this test.
    records = [web_archives.record(i, "http://a", None, b"payload %d " % i * 50, "2024-01-01T00:00:00Z") for i in range(5)]
    for wrap in (bytes, web_archives.gzip_member):
        parts = [wrap(r) for r in records]
        broken = bytearray(parts[1])
        broken[len(broken) // 2] ^= 0xFF
        data = b"junk" + parts[0] + bytes(broken) + parts[2] + parts[3][:-20] + parts[4] + parts[0][:30]
        found = list(web_archives.salvage(data))
        kept = [r.headers["warc-record-id"] for r in found if isinstance(r, web_archives.Record)]
        assert kept == ["<urn:page:0>", "<urn:page:2>", "<urn:page:4>"]
        gaps = [(g.start, g.end) for g in found if isinstance(g, web_archives.Gap)]
        at = 4 + len(parts[0])
        after = at + len(parts[1]) + len(parts[2])
        assert gaps == [(0, 4), (at, at + len(parts[1])), (after, after + len(parts[3]) - 20), (len(data) - 30, len(data))]


@pytest.mark.parametrize("level", [0, 6])
def test_salvage_reads_members_of_several_records(level):
    # Deliberately corrupted archives, made up for this test.
    rng = random.Random(12)
    records = [web_archives.record(i, "http://a", None, rng.randbytes(3000).hex().encode(), "2024-01-01T00:00:00Z") for i in range(5)]
    member = lambda parts: gzip.compress(b"".join(parts), level)
    whole = member(records)
    flipped = bytearray(whole)
    flipped[-len(whole) // 10] ^= 0xFF
    wrong_sum = whole[:-8] + bytes(4) + whole[-4:]
    one_bad = member([*records[:2], records[2].replace(b"0", b"1"), *records[3:]])
    other = web_archives.gzip_member(web_archives.record(9, "http://a", None, b"other", "2024-01-01T00:00:00Z"))
    for data, kept, gaps in [(whole, "01234", 0), (one_bad, "0134", 1), (wrong_sum, "01234", 1), (bytes(flipped), "0123", 1),
                             (whole[:len(whole) * 7 // 10], "012", 1)]:
        for after, more in ((b"", ""), (other, "9")):
            found = list(web_archives.salvage(data + after))
            ids = [r.headers["warc-record-id"][10:-1] for r in found if isinstance(r, web_archives.Record)]
            assert "".join(ids) == kept + more
            assert sum(isinstance(g, web_archives.Gap) for g in found) == gaps


def test_tree_encoding_equals_encoding_at_once():
    codec = bpe.TreeCodec(bpe.read_ranks(), leaf_chars=1)
    rng = random.Random(7)
    parts = ["'s", "'", "l", "re", " ", "  ", "\n", "\t", "a", "é", "日", "7", ".", "!", "😀", " "]
    for _ in range(1500):
        text = "".join(rng.choices(parts, k=rng.randrange(40)))
        ids = codec.encode(text)
        assert ids == codec.bpe.encode_ordinary(text)
        assert codec.decode(np.array(ids, np.int32)) == text.encode()


def test_encoded_table_decodes_to_its_texts(spark):
    docs = table(spark, [*ODD, "Don't stop"])
    rows = bpe.decode(bpe.encode(docs, bpe.read_ranks()), bpe.read_ranks()).collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in rows} == {i: t or "" for i, t in enumerate([*ODD, "Don't stop"])}
    assert bpe.encode(docs.limit(0), bpe.read_ranks()).count() == 0


def test_token_files_hold_library_ids_in_key_order(spark, scratch):
    texts = [*ODD, "two  blanks", " start", "end ", "a\n\nb c", "plain words here\nand there", "<|endoftext|>"]
    path = f"{scratch}/tokens-{random.getrandbits(60)}"
    text = token_files.read_tokenizer()
    token_files.write_tokens(table(spark, texts).orderBy("text"), path, text, end_id=50256)
    library = Tokenizer.from_str(text)
    library.encode_special_tokens = True
    start, expected = 0, []
    for i, t in enumerate(texts):
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 50256]
        expected.append((i, start, ids))
        start += len(ids)
    found = sorted(token_files.read_tokens(spark, path).collect())
    assert [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in found] == expected
    parts = [token_files.TokenPart.open(f"{path}/parts/{f}", 2) for f in sorted(os.listdir(f"{path}/parts"))
             if f.startswith("part-") and os.path.getsize(f"{path}/parts/{f}")]
    assert [i for p in parts for i in p.ids.tolist()] == [i for _, _, ids in expected for i in ids]


def test_fast_encoding_equals_the_library():
    encoder, rng = token_files.Encoder(token_files.read_tokenizer()), random.Random(3)
    assert encoder.fast
    parts = [" ", "\n", "\t", "\r\n", "\x1c", "\u3000", "a", "the", " word", "'s", "é", "ª", "x²", "Ⅷ", "日", "12", "#", ",", "<|endoftext|>"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u2").tolist() == ids


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data.
    texts = ["card 4111 1111 1111 1111 and 4111111111111112", "4111111111111111, call (212) 555-0187",
             "+1 (212) 555-0187 from 10.0.0.255 or 300.1.1.1", "born 1975-12-31, not 1975-02-30", "Ann.B@mail.example.org", *ODD]
    rows = {r.doc_id: r for r in pseudonyms.pseudonymise(table(spark, texts), "key").collect()}
    shape = lambda t: re.sub(r"\d", "0", t)
    assert all(shape(rows[i].text) == shape(texts[i]) for i in (0, 1, 3))
    assert [rows[i].n_replaced for i in range(5)] == [1, 2, 2, 1, 1]
    assert "4111111111111112" in rows[0].text and "300.1.1.1" in rows[2].text and "1975-02-30" in rows[3].text
    card = rows[0].text[5:24].replace(" ", "")
    assert card != "4111111111111111" and rows[1].text.startswith(card)
    assert rows[1].text[-14:] == re.search(r"\(.{13}", rows[2].text)[0]
    assert all(rows[i + 5].text == t and rows[i + 5].n_replaced == 0 for i, t in enumerate(ODD))


def test_card_numbers_beside_other_numbers(spark):
    # Made-up personal data; NN stands for a card number, which is to be replaced alone.
    around = ["NN 12/27", "NN 123", "NN-123", "no. 12 NN", "7 NN 2024-02-31", "NN 4111 1111 1111 1112", "NN NN", "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15"]
    cards = ["4111 1111 1111 1111", "4111111111111111", "3782-822463-10005"]
    texts = [a.replace("NN", c) for a in around for c in cards] + ["4111111111111111 212-555-0187 10.0.0.1", "1234567890123456 212-555-0187"]
    rows = {r.doc_id: r for r in pseudonyms.pseudonymise(table(spark, texts), "key").collect()}
    alone = {c: r.text for c, r in zip(cards, pseudonyms.pseudonymise(table(spark, cards), "key").orderBy("doc_id").collect())}
    assert all(alone[c] != c for c in cards)
    for i, (a, c) in enumerate(itertools.product(around, cards)):
        assert (rows[i].text, rows[i].n_replaced) == (a.replace("NN", alone[c]), a.count("NN"))
    assert [rows[len(around) * len(cards) + i].n_replaced for i in range(2)] == [3, 1]


def test_feistel_is_a_permutation(spark):
    from pyspark.sql import functions as F

    pairs = spark.range(189 * 7).select(pseudonyms.feistel(F.floor(F.col("id") / 7), F.col("id") % 7, F.lit(189), F.lit(7), "k", "t").alias("p"))
    assert pairs.select("p.l", "p.r").distinct().where("l between 0 and 188 and r between 0 and 6").count() == 189 * 7


def test_language_model_separates_held_out_texts(spark):
    rng = random.Random(8)
    # Two made-up languages with the same letters in another order.
    make = lambda lang: " ".join(rng.choice(["tako", "meri", "solu"] if lang == "aa" else ["okat", "irem", "ulos"]) for _ in range(9))
    rows = [(i, make(lang), lang) for i in range(60) for lang in ("aa", "bb")]
    docs = spark.createDataFrame([*rows, (99, None, "aa"), (98, "tako", None)], "doc_id long, text string, lang string")
    model = language.fit(docs)
    tests = table(spark, [make("aa"), make("bb"), None, "", "12 !", "OKAT IREM"])
    assert [r.lang_pred for r in language.predict(tests, model).orderBy("doc_id").collect()] == ["aa", "bb", "und", "und", "und", "bb"]
    assert {r.lang_pred for r in language.predict(tests, language.fit(docs.limit(0))).collect()} == {"und"}


def test_code_lengths_do_not_depend_on_neighbours(spark):
    docs = spark.createDataFrame([(i, t, "aa") for i, t in enumerate(sentences(9, 20))], "doc_id long, text string, lang string")
    model = language.fit(docs)
    texts = ["w1 w2", "", "w33", "abc w4"]
    together = model.code_lengths(pa.array(texts))
    assert np.allclose(together, np.concatenate([model.code_lengths(pa.array([t])) for t in texts]))


def test_seeds_hit_every_pair_of_replaced_words():
    window = decontamination.WINDOW
    for replaced in itertools.combinations(range(window), decontamination.REPLACED):
        assert any(all(o + m not in replaced for m in mask)
                   for mask in decontamination.MASKS for o in range(window - mask[-1]))


def test_short_items_are_hit_whichever_words_are_replaced():
    for size in range(1, decontamination.WINDOW):
        words = [f"w{i}" for i in range(size)]
        block = decontamination._Block(pa.RecordBatch.from_pydict({"item": [5], "text": [" ".join(words)]}))
        changes = list(itertools.combinations(range(size), size // 6))
        texts = ["before " + " ".join("new" if i in c else w for i, w in enumerate(words)) + " after" for c in changes]
        found = decontamination._matches(pa.RecordBatch.from_pydict({"id": range(len(texts)), "text": texts}), block)
        assert found.column("id").to_pylist() == list(range(len(texts)))
        assert set(found.column("matched_words").to_pylist()) == {size - size // 6}


def test_items_without_blanks_are_found(spark):
    items = ["水的沸点是多少度？", "日本で一番高い山は何ですか。答えは富士山です", "เมืองหลวง", "two words"]
    docs = ["问题：水的沸点是多少度，请回答", "「日本で一番高い山は何ですか。答えは富士山です」", "ชื่อเมืองหลวงคือ", "Two, words!", "two other words 水", *ODD]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.benchmark_overlaps(table(spark, docs), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(4)}


def test_benchmark_overlaps_tolerate_replaced_words(spark):
    items = sentences(10, 4, 20)
    changed = items[1].split()
    changed[3], changed[9] = "other", "words"
    docs = [f"before {items[0].upper()}, after", "x " + "!! ".join(changed), " ".join(items[2].split()[:9]), *sentences(11, 5, 40), *ODD]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (8, "")], "item_id long, text string")
    expected = {(0, 0, 20, 1), (1, 1, 18, 1)}
    for block in (1, 100):
        found = decontamination.benchmark_overlaps(table(spark, docs), benchmark, block_items=block)
        assert set(map(tuple, found.collect())) == expected
    assert decontamination.benchmark_overlaps(table(spark, docs), benchmark.limit(0)).count() == 0

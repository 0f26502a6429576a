"""Word BPE, periodic runs and phrases against the library or brute force, on small made-up rows."""

import random
import re
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from restock.llm import periodic_runs, phrases, word_bpe

# Null, empty, blank and one-word texts, a text without blanks, and a long one.
ODD = [None, "", " \n ", "word", "é" * 3000, "a b " * 5000]
TEXT = "doc_id long, text string, lang string, token_ids string, runs string, count long"


def table(spark, texts, langs=("en",)):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, langs[i % len(langs)], "x", "y", 5) for i, t in enumerate(texts)], TEXT)


def test_word_bpe_equals_the_library(spark):
    rng = random.Random(1)
    texts = [*ODD, "It's FINE<|endoftext|>now<|startoftext|> 'Re 123", "\x85q\x0bw x\x1cz", "é ́a ΑΣ, İ 中文字", "<|endoftext|>"]
    texts += ["".join(rng.choice("aabn  '") for _ in range(rng.randrange(60))) for _ in range(200)]
    texts += ["".join(chr(rng.choice([rng.randrange(1, 0x2FF), rng.randrange(1, 0xD7FF), 32])) for _ in range(40)) for _ in range(200)]
    tokenizer = word_bpe.read_tokenizer()
    library = Tokenizer.from_str(tokenizer)
    encoded = word_bpe.encode(table(spark, texts), tokenizer)
    assert sorted(encoded.columns) == sorted(TEXT.replace(",", "").split()[::2])
    for row in word_bpe.decode(encoded, tokenizer).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert word_bpe.encode(table(spark, []), tokenizer).count() == 0


def test_a_long_word_is_covered_by_its_tokens():
    codec = word_bpe.PrefixCodec(word_bpe.read_tokenizer())
    ids, _ = codec.chunks(["ab" * 10_000])
    assert codec.size[ids].sum() == 20_000


def test_word_bpe_refuses_merges_out_of_order():
    tokenizer = """{"version": "1.0", "added_tokens": [], "model": {"type": "BPE", "end_of_word_suffix": "</w>",
        "vocab": {"a": 0, "b": 1, "a</w>": 2, "ab": 3, "aba</w>": 4}, "merges": [["ab", "a</w>"], ["a", "b"]]}}"""
    with pytest.raises(ValueError, match="merges must follow"):
        word_bpe.PrefixCodec(tokenizer)


def runs_of(words, exponent, shortest):
    found = {}
    for p in range(1, len(words) // exponent + 1):
        same = [i + p < len(words) and words[i] == words[i + p] for i in range(len(words))]
        start = None
        for i, s in enumerate(same):
            if s and start is None:
                start = i
            elif not s and start is not None:
                if i + p - start >= max(shortest, exponent * p):
                    found.setdefault((start, i + p - start), p)
                start = None
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("exponent, shortest", [(4, 6), (2, 2)])
def test_periodic_runs_equal_brute_force(spark, exponent, shortest):
    rng = random.Random(2)
    texts = [*ODD, "x x x x x", "a b a a b a a b a a b a c", "w " * 7 + "\n" + "v w " * 9]
    for _ in range(300):
        start = [rng.choice("abcé"[:rng.randrange(1, 5)]) for _ in range(rng.randrange(40))]
        texts.append(" ".join(start + start[:rng.randrange(1, 9)] * rng.randrange(9) + ["c"] * rng.randrange(3)))
    for row in periodic_runs.find_runs(table(spark, texts), exponent, shortest).collect():
        words = (row.text or "").split()
        expected = runs_of(words, exponent, shortest) if len(words) < 1000 else [(0, 10_000, 2)]
        assert [tuple(r) for r in row.runs] == expected
        gone = {i for s, n, p in expected for i in range(s + p, s + n)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic_runs.find_runs(table(spark, [])).count() == 0


def best_phrases(rows, least, longest, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, count in counts.items():
        common = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {q[i:j] for q, a in common.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                  if j - i < len(q) and a >= common[q[i:j]]}
        scored = []
        for p in common.keys() - inside:
            score, k = min((1000 * common[p] * total[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -common[p], " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, total[lang], -score)
                for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("least, longest, top", [(3, 5, 2000), (20, 4, 10), (2, 2, 5)])
def test_collocations_equal_brute_force(spark, monkeypatch, least, longest, top):
    # Many small shards, whose counts must add up.
    monkeypatch.setattr(phrases, "SHARD_BYTES", 500)
    rng = random.Random(3)
    words, gaps = ["a", "B", "b", "é", "dd", "The", "the"], [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r\n"]
    texts = [*ODD[:5], *("".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(50))) for _ in range(300))]
    docs = table(spark, texts, ["en", "fr", None, "en"]).repartition(3)
    rows = phrases.collocations(docs, least, longest, top).collect()
    assert sorted(tuple(r) for r in rows) == best_phrases([(r.text, r.lang) for r in docs.collect()], least, longest, top)


def test_no_documents_have_no_phrases(spark):
    assert phrases.collocations(table(spark, [])).collect() == []

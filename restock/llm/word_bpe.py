"""BPE with word ends, encoded by dynamic programming over the prefixes of words.

The BPE encoding of a word's prefix ends with exactly one token, and without that token it
is the encoding of a shorter prefix.  So one token for each prefix describes them all.  A
suffix automaton, whose states are the ends of all tokens, is read backwards from each letter
to find the tokens that end there.  The right one is that whose left neighbour, the last token
of the prefix before it, fits: BPE on the two of them side by side merges nothing across their
border.  The ids are then read off backwards from the end of the word.

All different words of a few megabytes of text go through these steps together, as arrays.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from restock.llm.columns import SPACE, flat, mix, slices, words

END = 0x1000  # added to a word's last letter, which has tokens of its own
LETTER_BITS = 13
SLICE_BYTES = 2 << 20
KNOWN_PAIRS = 1 << 20
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PRINTABLE = "".join(map(chr, range(0x21, 0x7F)))
BLANK, MARKS, DIGIT, LETTERS = range(4)
KINDS = np.array([BLANK if c <= 0x20 else DIGIT if chr(c).isdigit() else LETTERS if chr(c).isalpha() else MARKS for c in range(128)])


class IntTable:
    """Numbers of 32 bits for keys of 64 bits, none of them negative; -1 for any other key."""

    def __init__(self, slots: int):
        """`slots` is a power of two, and over the number of keys."""
        self.keys, self.values, self.used = np.full(slots, -1), np.zeros(slots, np.int32), 0

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return mix(keys.view(np.uint64)).view(np.int64) & len(self.keys) - 1

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add different new keys."""
        self.used += len(keys)
        place = self._place(keys)
        while len(keys):
            free = self.keys[place] == -1
            self.keys[place[free]] = keys[free]
            there = self.keys[place] == keys
            self.values[place[there]] = values[there]
            keys, values, place = keys[~there], values[~there], place[~there] + 1 & len(self.keys) - 1

    def get(self, keys: np.ndarray) -> np.ndarray:
        found, place = np.full(len(keys), -1, np.int32), self._place(keys)
        there = self.keys[place]
        hit = there == keys
        found[hit] = self.values[place[hit]]
        waiting = np.flatnonzero(~hit & (there != -1))
        while len(waiting):
            place[waiting] = place[waiting] + 1 & len(self.keys) - 1
            there = self.keys[place[waiting]]
            hit = there == keys[waiting]
            found[waiting[hit]] = self.values[place[waiting[hit]]]
            waiting = waiting[~hit & (there != -1)]
        return found


class Neighbours:
    """Whether BPE leaves two neighbouring tokens as they are.

    Over time a token's first and last parts grow by merges of rising rank.  A merge across
    the border happens if its rank comes up while both parts beside the border are there.
    """

    def __init__(self, merges: dict[tuple[int, int], tuple[int, int]], tokens: int):
        self.never, self.ranks = len(merges), IntTable(4 << len(merges).bit_length())
        self.ranks.add(np.array([a << 32 | b for a, b in merges], np.int64), np.array([r for r, _ in merges.values()], np.int64))
        parts = {token: (*pair, rank) for pair, (rank, token) in merges.items()}
        self.first, self.last = ([self._edge(parts, token, side) for token in range(tokens)] for side in (0, 1))
        self.first, self.last = self._arrays(self.first), self._arrays(self.last)
        self.known = IntTable(2 * KNOWN_PAIRS)

    def _edge(self, parts: dict, token: int, side: int) -> list[tuple[int, int]]:
        """The parts that stand at one side of a token over time, each with the rank that ends it."""
        found = [(token, self.never)]
        while token in parts:
            token, until = parts[token][side], parts[token][2]
            found.append((token, until))
        return found

    @staticmethod
    def _arrays(edges: list[list[tuple[int, int]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        size = np.array([len(e) for e in edges])
        both = np.zeros((len(edges), size.max(), 2), np.int64)
        both[np.arange(size.max()) < size[:, None]] = [x for e in edges for x in e]
        return size, both[..., 0], both[..., 1]

    def fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        found = self.known.get(pairs)
        new = np.unique(pairs[found < 0])
        if len(new):
            if self.known.used + len(new) > KNOWN_PAIRS:
                self.known = IntTable(2 << max(KNOWN_PAIRS, len(new)).bit_length())
            self.known.add(new, self._test(new >> 32, new & 0xFFFFFFFF))
            return self.fit(left, right)
        return found == 1

    def _test(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        fits = np.ones(len(left), np.int32)
        (sizes_a, last, until_a), (sizes_b, first, until_b) = self.last, self.first
        for i in range(last.shape[1]):
            for j in range(first.shape[1]):
                k = np.flatnonzero((sizes_a[left] > i) & (sizes_b[right] > j))
                a, b = left[k], right[k]
                rank = self.ranks.get(last[a, i] << 32 | first[b, j])
                # Of equal pairs in a row the leftmost is merged first.
                fits[k[(rank >= 0) & (rank < until_a[a, i]) & (rank <= until_b[b, j])]] = 0
        return fits


class PrefixCodec:
    """Encodes and decodes with a tokenizer file (its text) whose model is BPE with an end-of-word suffix.

    The file's normalizer, split pattern and added tokens apply as in the tokenizers library.
    The normalizer must take each word by itself.  A codec that only decodes needs less memory.
    """

    def __init__(self, tokenizer: str, encodes: bool = True):
        spec, self.library = json.loads(tokenizer), Tokenizer.from_str(tokenizer)
        added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.added, self.any_added = added, re.compile("(" + "|".join(map(re.escape, added)) + ")" if added else "(?!)")
        names = {number: token for token, number in {**spec["model"]["vocab"], **added}.items()}
        self.names = pa.array([names.get(i, "") for i in range(max(names) + 1)])
        self.normal = self.library.normalizer.normalize_str if self.library.normalizer else str
        # Whether `split` may take the place of the library for texts of ASCII.
        splitter = json.dumps(spec.get("pre_tokenizer"))
        self.plain_ascii = json.dumps(SPLIT) in splitter and self.normal(PRINTABLE) == PRINTABLE.lower()
        if encodes:
            self._read_merges(spec["model"])

    def _read_merges(self, model: dict) -> None:
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a.removesuffix(suffix) + b]) for rank, (a, b) in enumerate(pairs)}
        made = {token: rank for rank, token in merges.values()}
        if len(made) < len(merges) or any(made.get(part, -1) >= rank for pair, (rank, _) in merges.items() for part in pair):
            raise ValueError("each token must come from one merge, and merges must follow those of their parts")
        self.neighbours = Neighbours(merges, max(vocabulary.values()) + 1)
        self._read_endings(vocabulary, suffix)

    def _read_endings(self, vocabulary: dict[str, int], suffix: str) -> None:
        steps, self.token, self.size = {}, [-1], np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            letters = [ord(c) for c in token.removesuffix(suffix)]
            letters[-1] += END * token.endswith(suffix)
            state, self.size[number] = 0, len(letters)
            for letter in reversed(letters):
                state = steps.setdefault(state << LETTER_BITS | letter, len(self.token))
                if state == len(self.token):
                    self.token.append(-1)
            self.token[state] = number
        self.token, self.steps = np.array(self.token), IntTable(4 << len(steps).bit_length())
        self.steps.add(np.array([*steps], np.int64), np.array([*steps.values()]))

    def words(self, letters: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has; `letters` are byte letters, and no word is empty."""
        letters = letters.astype(np.int64)
        letters[ends - 1] += END
        sizes = np.diff(ends, prepend=0)
        nth = np.arange(len(letters)) - np.repeat(ends - sizes, sizes)
        place, state, size, found = np.arange(len(letters)), np.zeros(len(letters), np.int64), 0, []
        while len(place):
            state = self.steps.get(state << LETTER_BITS | letters[place - size])
            place, state, size = place[state >= 0], state[state >= 0].astype(np.int64), size + 1
            token = self.token[state]
            found.append((place[token >= 0], token[token >= 0]))
            inside = nth[place] >= size
            place, state = place[inside], state[inside]
        place, token = (np.concatenate(x) for x in zip(*found))
        by_length = np.argsort(nth[place], kind="stable")
        place, token = place[by_length], token[by_length]
        cuts = np.searchsorted(nth[place], np.arange(sizes.max() + 1))
        last = np.full(len(letters), -1)
        for a, b in zip(cuts[:-1], cuts[1:]):
            at, new = place[a:b], token[a:b]
            before = at - self.size[new]
            fits = self.size[new] > nth[at]
            inner = np.flatnonzero(~fits)
            fits[inner] = self.neighbours.fit(last[before[inner]], new[inner])
            last[at[fits]] = new[fits]
        # Back from the end of each word.
        chosen, at, word = np.zeros(len(letters), bool), ends - 1, np.arange(len(ends))
        while len(at):
            chosen[at] = True
            size = self.size[last[at]]
            at = (at - size)[size <= nth[at]]
        return last[chosen], np.add.reduceat(chosen, ends - sizes, dtype=np.int64)

    def split(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words of texts of ASCII without white space or apostrophes: letters, where each ends, and its text."""
        joined = np.frombuffer(" ".join(texts).lower().encode(), np.uint8)
        kind = KINDS[joined]
        # Digits stand alone; letters and marks stand in runs of their kind.
        start = np.append(True, (kind[1:] != kind[:-1]) | (kind[1:] == DIGIT)) & (kind != BLANK)
        text = np.cumsum(kind == BLANK)[start]
        solid = kind != BLANK
        return joined[solid], np.append(np.flatnonzero(start[solid])[1:], solid.sum()), text

    def chunks(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts without white space of ASCII, in a row, and how many each has."""
        plain, spaced, pieces, owner, added = [], [], [], [], []
        for i, text in enumerate(texts):
            if not text.isprintable() or self.any_added.search(text):
                for part in filter(None, self.any_added.split(text)):
                    if part in self.added:
                        added.append((i, len(pieces), self.added[part]))
                    else:
                        new = [letters for letters, _ in self.library.pre_tokenizer.pre_tokenize_str(self.normal(part))]
                        pieces += new
                        owner += [i] * len(new)
            elif self.plain_ascii and text.isascii() and "'" not in text:
                plain.append(i)
            else:
                spaced.append(i)
        # One call of the library for many texts; the blanks between them stay single.
        joined = self.normal(" ".join([texts[i] for i in spaced]))
        blanks = np.flatnonzero(np.frombuffer(joined.encode("utf-32-le"), np.uint32) == 0x20)
        split = self.library.pre_tokenizer.pre_tokenize_str(joined) if joined else []
        pieces += [letters for letters, _ in split]
        letters = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(p) for p in pieces], dtype=np.int64)
        owner = np.concatenate([np.array(owner, np.int64), np.array(spaced, np.int64)[
            np.searchsorted(blanks, np.array([at for _, (at, _) in split], np.int64))]])
        if plain:
            more, more_ends, text = self.split([texts[i] for i in plain])
            letters, ends = np.concatenate([letters, more]), np.concatenate([ends, len(letters) + more_ends])
            owner = np.concatenate([owner, np.array(plain)[text]])
        ids, counts = self.words(letters, ends) if len(ends) else (np.zeros(0, np.int64), ends)
        owner = np.repeat(owner, counts)
        places = np.concatenate([[0], np.cumsum(counts)])[[at for _, at, _ in added]]
        ids, owner = np.insert(ids, places, [x for _, _, x in added]), np.insert(owner, places, [i for i, _, _ in added])
        return ids[np.argsort(owner, kind="stable")].astype(np.int32), np.bincount(owner, minlength=len(texts))

    def encode(self, column: pa.Array) -> pa.ListArray:
        """The ids of each text of a column."""
        data, offsets = flat(column)
        starts, ends, before = words(data, offsets)
        bounds = np.concatenate([[0], np.cumsum(ends - starts)])
        found = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data[~SPACE[data]]))
        coded = found.dictionary_encode()
        ids, sizes = self.chunks(coded.dictionary.to_pylist())
        nth = coded.indices.to_numpy()
        lists = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]), ids)
        ends = np.concatenate([[0], np.cumsum(sizes[nth])])[before]
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), lists.take(pa.array(nth)).flatten())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The tokens of each list in a row, with a blank between them, as the library does without a decoder."""
        if self.library.decoder is not None:
            return pa.array([self.library.decode(x or [], skip_special_tokens=False) for x in ids.to_pylist()], pa.string())
        ids = pc.fill_null(ids, pa.scalar([], ids.type)) if ids.null_count else ids
        bounds = ids.offsets.to_numpy()
        tokens = self.names.take(ids.flatten())
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds - bounds[0]), tokens), " ")


_codecs: dict[tuple[int, bool], PrefixCodec] = {}


def codec(tokenizer: str, encodes: bool = True) -> PrefixCodec:
    """One codec, with the pairs it has seen, for each tokenizer and Python worker."""
    key = hash(tokenizer), encodes
    if key not in _codecs:
        _codecs[key] = PrefixCodec(tokenizer, encodes)
    return _codecs[key]


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer file's text; `TOKENIZER_DIR` names the folder of the default one."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def encode(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Append the token ids of each whole text as array<int>; a null text has none.

    All columns are kept, and one already named `ids` is replaced.  Each row stands alone,
    so repeated rows and empty tables need no care.
    """
    docs = docs.drop(ids) if ids != text else docs
    kept = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(tokenizer)
        for batch in batches:
            for part in slices(batch, text, SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([*part.columns, bpe.encode(part.column(text))], names=[*kept, ids])

    return docs.mapInArrow(run, docs.withColumn(ids, F.lit(None).cast("array<int>")).schema)


def decode(encoded: DataFrame, tokenizer: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Append the text that the token ids stand for; null ids give an empty text."""
    encoded = encoded.drop(decoded) if decoded != ids else encoded
    kept = encoded.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(tokenizer, encodes=False)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                yield pa.RecordBatch.from_arrays([*part.columns, bpe.decode(part.column(ids))], names=[*kept, decoded])

    return encoded.mapInArrow(run, encoded.withColumn(decoded, F.lit(None).cast("string")).schema)

"""Phrases against a count of every sequence of words."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tollgate.llm import phrases
from tollgate.llm.phrases import collocations

SCHEMA = "doc_id long, text string, lang string, n int, rank int"


def brute_force(docs, least, top=2000):
    count, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in docs:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for n in range(1, 5):
                count[lang].update(zip(*(words[i:] for i in range(n))))
    out = []
    for lang, f in count.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < least:
                continue
            inside = lambda longer: any(longer[i:i + len(phrase)] == phrase for i in range(len(longer) - len(phrase) + 1))
            if any(b >= least and len(q) > len(phrase) and 100 * b >= 80 * a and inside(q) for q, b in f.items()):
                continue
            cuts = [(2000000 * a // (f[phrase[:k]] + f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


def made_up(seed, n=150):
    """Documents with a few words that often stand together."""
    draw = random.Random(seed)
    words = ["a", "B", "b", "ç", "É", "new", "york", "New", "x y", " ", "ß", "0", "the", "city"]
    rows = []
    for i in range(n):
        text = "".join(draw.choice([*words, "new york city", "of the", "a a a a a"]) + draw.choice(["  ", " ", "\t", " ", ", ", "\n", "."])
                       for _ in range(draw.randrange(60)))
        rows.append((i, text, draw.choice(["en", "de", None, ""]), 1, 2))
    return rows + [(n, None, "en", 1, 2), (n + 1, "", "fr", 1, 2), (n + 2, "?", None, 1, 2)]


@pytest.mark.parametrize("least,top", [(30, 2000), (5, 40)])
def test_all_sequences(spark, least, top):
    docs = made_up(least)
    got = collocations(spark.createDataFrame(docs, SCHEMA).repartition(5), least, top=top).collect()
    assert sorted(tuple(r) for r in got) == brute_force(docs, least, top)
    assert got


def test_hashes_that_share_bits(spark, monkeypatch):
    """With a bitmap of 64 bits everything looks frequent, and the result stays the same."""
    monkeypatch.setattr(phrases, "FILTER_BITS", 6)
    docs = made_up(3)
    got = collocations(spark.createDataFrame(docs, SCHEMA), 30).collect()
    assert sorted(tuple(r) for r in got) == brute_force(docs, 30)


def test_no_words(spark):
    for docs in ([], [(1, None, None, 1, 1)], [(1, " . ", "en", 1, 1)]):
        assert collocations(spark.createDataFrame(docs, SCHEMA)).collect() == []


def test_chunks_keep_every_text():
    texts = pa.array(["a" * n for n in (0, 5 << 20, 9 << 20, 1, 20 << 20, 0, 3)])
    assert pa.concat_arrays(phrases._chunks(texts)).equals(texts)
    assert list(phrases._chunks(texts[:0])) in ([], [texts[:0]])

def test_each_place_is_counted_once():
    """Only the longest sequence from each word on is counted, not also all that it begins with."""
    codes, vocabulary = phrases.words(pa.array(["a b c d e. a b", "a b c d"]))
    everything = phrases._longest("en", codes, vocabulary, np.full(1, -1), 4)
    counts = {phrase: n for batch in everything for phrase, n in zip(*(c.to_pylist() for c in batch.columns[1:]))}
    assert counts == {"": 11, "a b c d": 2, "b c d e": 1, "c d e": 1, "d e": 1, "e": 1, "a b": 1, "b": 1,
                      "b c d": 1, "c d": 1, "d": 1}

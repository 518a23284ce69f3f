"""Spelling variants, compared with all possible edits of each word."""

import os
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from ridgeline.llm import spellings
from ridgeline.session import read_table

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def counted(docs, slip_every=199, min_count=5):
    counts = Counter()
    for doc_id, text in docs:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = word.translate(UPPER)
            h = crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if slip_every and h % slip_every == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            if len(word) >= 6:
                counts[word] += 1
    return {word: n for word, n in counts.items() if n >= min_count}


def expected(counts, ratio=5):
    alphabet, forms, near = set("".join(counts)), {}, {}
    for word, n in counts.items():
        ends = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        edits = {a + b[1:] for a, b in ends if b} | {a + x + b[1:] for a, b in ends if b for x in alphabet} | {a + x + b for a, b in ends for x in alphabet}
        near[word] = [e for e in edits if e in counts and e != word]
        best = min(near[word], key=lambda e: (-counts[e], e), default=None)
        forms[word] = best if best and counts[best] >= ratio * n else None
    rows = []
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.append((word, forms[word], root, n, len(near[word]), counts.get(forms[word])))
    return sorted(rows)


def found(df):
    return sorted(tuple(r) for r in df.select("word", "form", "root", "n", "n_near", "form_n").collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    docs = read_table(spark, tables, "documents").select("doc_id", "text").collect()
    assert found(spellings.spelling_report(spark, tables)) == expected(counted(docs))


def random_words(count, letters, sizes, seed):
    pick = random.Random(seed)
    return {"".join(pick.choices(letters, k=pick.choice(sizes))): pick.choice([5, 5, 9, 30, 200, 5000]) for _ in range(count)}


@pytest.mark.parametrize("words", [random_words(600, "ab", range(2, 10), 1), random_words(300, "aé\U0001f600", range(2, 7), 2), {"a" * n: 5**n for n in range(2, 12)}])
def test_words_of_few_letters(spark, words):
    assert found(spellings.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n bigint"))) == expected(words)


def test_crowded_halves_are_split(spark, monkeypatch):
    monkeypatch.setattr(spellings, "INDEX_WORDS", 20)
    monkeypatch.setattr(spellings, "BATCH", 7)
    words = {"same" + word: n for word, n in random_words(300, "abc", range(2, 6), 3).items()}
    assert found(spellings.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n bigint"))) == expected(words)


def test_word_counts_of_unusual_texts(spark, monkeypatch):
    monkeypatch.setattr(spellings, "COUNTED_WORDS", 3)
    docs = [(None, "Straße straßE STRASSE"), (1, None), (2, ""), (3, "Éclair éclair éclair 12345678"), (3, "word" * 100_000), (4, "abcdef-ghijkl_mnopqr " * 5000)]
    given = spark.createDataFrame([(text, "x", doc_id) for doc_id, text in docs], "body string, word string, n bigint")
    counts = spellings.word_counts(given, doc_id="n", text="body", min_count=1, slip_every=2)
    assert dict(map(tuple, counts.collect())) == counted(docs, 2, 1)
    assert "abcdef" in dict(map(tuple, spellings.word_counts(given, doc_id="n", text="body").collect()))


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id bigint, text string")
    for given in (docs, docs.limit(0)):
        assert spellings.spelling_variants(spellings.word_counts(given)).count() == 0

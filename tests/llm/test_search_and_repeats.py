"""Ranked search, long repeats and spelling variants against plain Python versions, on small texts made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from agentlens.llm import search, spelling
from agentlens.llm.long_repeats import drop_long_repeats
from agentlens.llm.search import search_documents
from agentlens.llm.spelling import count_words, group_variants

SCHEMA = "doc_id long, text string, first int, runs string, n string, score string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def small(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, shared passages, runs of one letter, NULLs, and columns whose names the operators use too."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéñÀ", weights=[9, 9, 5, 5, 5, 2, 1, 1], k=rng.randint(1, 8))) for _ in range(250)]
    passage = " ".join(rng.choices(vocabulary, k=90))
    texts = [None, "", " \n", "x" * 700, "y" * 199, "z" * 200, "Ünï 日本語 🙂 2nd text"]
    for i in range(90):
        words = rng.choices(vocabulary, k=rng.randint(3, 150))
        if i % 5 == 0:
            at = rng.randrange(len(words))
            words[at:at] = passage.split()[rng.randint(0, 30) :]
        texts.append(rng.choice(texts) if i % 11 == 0 else " ".join(words).replace("a", "A", 3))
    made = [(i * 3, text, 1, "r", "n", "s") for i, text in enumerate(texts)]
    return [*made, (None, passage, 1, "r", "n", "s"), made[20], made[20]]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("length", [200, 60])
def test_long_repeats_go_wherever_they_stand(documents, rows, none, length):
    texts = [(text or "").encode() for _, text, *_ in rows]
    starts = Counter(text[i : i + length] for text in texts for i in range(len(text) - length + 1))
    expected = []
    for (doc, *_), text in zip(rows, texts, strict=True):
        gone = {k for i in range(len(text) - length + 1) if starts[text[i : i + length]] > 1 for k in range(i, i + length)}
        kept = bytes(b for i, b in enumerate(text) if i not in gone)
        expected.append((doc, len(text), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(kept).hexdigest()))
    found = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in drop_long_repeats(documents, length).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert drop_long_repeats(none, length).count() == 0


@pytest.mark.parametrize("shard,block", [(4096, 1024), (7, 3)])
def test_search_ranks_as_a_comparison_with_every_document(spark, documents, rows, none, monkeypatch, shard, block):
    monkeypatch.setattr(search, "SHARD_DOCUMENTS", shard)
    monkeypatch.setattr(search, "QUERY_BLOCK", block)
    terms = [(doc, Counter(TERM.findall(small(text)))) for doc, text, *_ in rows]
    terms = [(doc, own) for doc, own in terms if own]
    n, total = len(terms), sum(sum(own.values()) for _, own in terms)
    df = Counter(term for _, own in terms for term in own)
    weight = {term: math.floor(1000 * math.log((2 * n + 2) / (2 * k + 1))) for term, k in df.items()}
    items = [(i, rows[j][1]) for i, j in enumerate([0, 1, 6, 12, 17, 23, 29, 40, 55])] + [(3, rows[12][1]), (None, "abc 2nd"), (99, "unseen")]
    expected = set()
    for item, text in set(items):
        scores = []
        for doc, own in terms:
            m = 25 + 75 * sum(own.values()) * n // total
            score = sum(k * weight[t] * (1_000_000_000 * own[t] // (1000 * own[t] + 8 * m)) for t, k in Counter(TERM.findall(small(text))).items() if t in own)
            scores.append((-score, doc is None, doc))
        expected |= {(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:10], 1) if score}
    queries = spark.createDataFrame(items, "item_id long, text string")
    assert {tuple(r) for r in search_documents(documents, queries).collect()} == expected
    assert search_documents(none, queries).count() == search_documents(documents, queries.limit(0)).count() == 0


def one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("cell", [20_000, 5])
def test_spelling_variants_are_those_of_a_comparison_of_all_words(spark, documents, rows, none, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell)
    monkeypatch.setattr(spelling, "LEAF_WORDS", 3)
    counts = Counter()
    for doc, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = small(run)
            h = crc32(f"{'' if doc is None else doc}:{run}".encode())
            counts[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 7 == 0 else run] += 1
    counts = {word: n for word, n in counts.items() if len(word) >= 3 and n >= 2}
    words = count_words(documents, rare_slip=7, least_length=3, least_n=2)
    assert {r.word: r.n for r in words.collect()} == counts
    near = {word: sorted((-counts[x], x) for x in counts if one_edit_apart(word, x)) for word in counts}
    form = {word: own[0][1] if own and -own[0][0] >= 2 * counts[word] else None for word, own in near.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    expected = {(word, form[word], root(word), n, len(near[word]), counts.get(form[word])) for word, n in counts.items()}
    assert any(form.values())
    assert {tuple(r) for r in group_variants(words).collect()} == expected
    assert group_variants(count_words(none)).count() == 0


def test_letter_counts_of_long_words_do_not_overflow():
    letters = np.full((1, 70_000), ord("x"), np.uint32)
    assert spelling.letter_counts(letters).max() == 70_000

"""Ranked search, language identification and spelling variants against plain statements of their results.

All texts here are made up for the tests.
"""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import language_id, lexical_search, spelling_variants

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")


def best_documents(docs, items, k):
    counted = [(i, Counter(TERM.findall(t.translate(LOWER)))) for i, t in docs if i is not None and t]
    counted = [(i, c, c.total()) for i, c in counted if c]
    total = sum(n for *_, n in counted)
    df = Counter(t for _, c, _ in counted for t in c)
    out = Counter()
    for item, terms in items.items():
        scores = []
        for doc, c, n in counted:
            m = 50 + 50 * n * len(counted) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * df[t] + 1)))
                * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m))
                for t in terms
                if t in c
            )
            scores += [(-score, doc)] * (score > 0)
        out.update((item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1))
    return out


@pytest.fixture(scope="module")
def searched():
    draw = random.Random(4)
    words = ["oak", "elm", "Ash", "é1", "漢字", "fir", "yew", "x"]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 12))) for _ in range(150)]
    odd = [(None, "oak elm"), (500, None), (501, ""), (502, ".,;!"), (3, "oak"), (503, "OAK\x00elm_ash-Fir " * 3000)]
    return [*enumerate(texts), *((i + 200, "elm oak fir") for i in range(40)), *odd]


def test_search(spark, searched, monkeypatch):
    docs = spark.createDataFrame([(i, t, "x") for i, t in searched], "doc_id long, text string, bag string").repartition(5)
    rows = [(1, "Oak, elm oak"), (2, "É1 漢字 nowhere"), (2, "yew"), (3, None), (4, "..."), (None, "oak"), (5, "fir é1 x")]
    items = spark.createDataFrame(rows, "item_id long, text string")
    terms = {1: {"oak", "elm"}, 2: {"É1", "漢字", "nowhere", "yew"}, 5: {"fir", "é1", "x"}}
    want = best_documents(searched, terms, 7)
    assert Counter(tuple(r) for r in lexical_search.search(docs, items, 7).collect()) == want
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 20)  # items in several blocks
    monkeypatch.setattr(lexical_search, "CELLS", 60)  # classes in several parts
    assert Counter(tuple(r) for r in lexical_search.search(docs, items, 7).collect()) == want


def test_search_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "oak")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    for a, b in ((docs.limit(0), items), (docs, items.limit(0)), (docs.limit(0), items.limit(0))):
        assert lexical_search.search(a, b).count() == 0


def test_best_path_is_the_best_of_all():
    draw = np.random.default_rng(3)
    counts = np.array([4, 0, 5, 1])
    scores = draw.normal(0, 3, (counts.sum(), 3))
    scores[2, 0] = -np.inf
    got, start = language_id.best_paths(scores, counts, 2.0), 0
    for n in counts:
        own = scores[start : start + n]

        def value(path, own=own):
            return sum(own[i, p] for i, p in enumerate(path)) - 2.0 * sum(a != b for a, b in itertools.pairwise(path))

        best = max(itertools.product(range(3), repeat=int(n)), key=value)
        assert tuple(got[start : start + n]) == best
        start += n


SYLLABLES = {
    "north": ["ska", "ner", "ost", "vik", "und"],
    "south": ["lla", "rio", "eza", "ona", "que"],
    "east": ["ска", "нер", "ост", "вик", "унд"],
}


def invented(lang: str, seed: int, words: int) -> str:
    draw = random.Random(f"{lang}{seed}")
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(invented(lang, i, 40), lang) for lang in SYLLABLES for i in range(30)]
    frame = spark.createDataFrame([*rows, (None, "north"), ("", "south"), ("ska", None)], "text string, lang string")
    return language_id.LanguageModel.fit(frame)


def test_languages_of_new_texts(spark, model):
    rows = [(i, invented(lang, 1000 + i, 5 + i), lang) for i, lang in enumerate(list(SYLLABLES) * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang in rows) >= 0.98 * len(rows)
    assert all(0 <= r.score <= 1 for r in found.values())


def test_spans_of_mixed_texts(spark, model):
    parts = [invented("north", 1, 30), invented("south", 2, 20), invented("east", 3, 10)]
    rows = [(1, " -- ".join(parts)), (2, None), (3, ""), (4, "12 ... 😀"), (5, "漢字"), (1, parts[0] * 2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    mixed, *rest = language_id.identify(docs, model).collect()
    assert [rows[0][1][s.start : s.end] for s in mixed.spans] == parts
    assert [s.lang for s in mixed.spans] == list(SYLLABLES)
    assert mixed.lang_pred == "north" and 0.4 < mixed.score < 0.7
    assert [(r.lang_pred, r.score, r.spans) for r in rest[:3]] == [("und", 0.0, [])] * 3
    assert rest[3].lang_pred in SYLLABLES  # a script that no language uses
    assert rest[4].lang_pred == "north" and rest[4].spans[0].end == len(parts[0]) * 2000


def test_no_languages_and_no_texts(spark, model):
    labelled = spark.createDataFrame([("ska", None)], "text string, lang string")
    unfit = language_id.LanguageModel.fit(labelled)
    docs = spark.createDataFrame([(1, "ska ner")], "doc_id long, text string")
    assert [(r.lang_pred, r.score) for r in language_id.identify(docs, unfit).collect()] == [("und", 0.0)]
    assert language_id.identify(docs.limit(0), model).count() == 0


def variants(texts, least):
    uses = Counter(w.translate(LOWER) for t in texts for w in LETTERS.findall(t or ""))
    uses = {w: n for w, n in uses.items() if len(w) >= 6 and n >= least}

    def near(a, b):
        if abs(len(a) - len(b)) > 1 or a == b:
            return False
        short, long = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    found = {}
    for word, n in uses.items():
        others = [(-uses[w], w) for w in uses if near(word, w)]
        less, form = min(others, default=(0, None))
        found[word] = (form if form and -less >= 5 * n else None, n, len(others))
    out = set()
    for word, (form, n, n_near) in found.items():
        root = word
        while found[root][0]:
            root = found[root][0]
        out.add((word, form, root, n, n_near, uses[form] if form else None))
    return out


def test_spelling_variants(spark):
    draw = random.Random(9)
    base = ["lantern", "bottles", "aaaaaaa", "çédille", "mirrors"]
    texts = []
    for word in base:
        other = word
        for weight in (250, 40, 7, 1):  # misspellings of misspellings
            texts += [f"{other.upper() if draw.random() < 0.1 else other}, 1{other}x-"] * weight
            place = draw.randrange(len(other))
            other = draw.choice([other[:place] + other[place + 1 :], other[:place] + "a" + other[place:], "b" + other[1:]])
    texts += [None, "", "   ", "lanterm " * 9, "lantersn" * 500000, "short"]
    texts += ["ab" * 400, "ab" * 400 + "c", "ab" * 300 + "b" + "ab" * 100] + ["aaaaaaaa aaaaaa"] * 3
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(3)
    got = {tuple(r) for r in spelling_variants.spelling_variants(docs, min_uses=1).collect()}
    assert got == variants(texts, 1)
    assert max(len({r[2] for r in got if r[1]}), 0) > 2
    assert spelling_variants.spelling_variants(docs.limit(0)).count() == 0

"""Ranked word search against a plain-Python version."""

import math
import random
import re
from collections import Counter

from pointsieve.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter("".join(c.lower() if c.isascii() else c for c in term) for term in TERM.findall(text or ""))


def plain_ranking(docs, questions, k):
    held, there = Counter(), [(i, terms(t)) for i, t in docs]
    there = [(i, t) for i, t in there if t]
    for _, t in there:
        held.update(t.keys())
    total = sum(sum(t.values()) for _, t in there)
    for item, text in questions:
        weights = {t: math.floor(1000 * math.log((2 * len(there) + 2) / (2 * held[t] + 1))) for t in terms(text)}
        scores = []
        for i, t in there:
            m = 50 + 50 * sum(t.values()) * len(there) // total
            scores.append((-sum(w * (10**9 * t[x] // (1000 * t[x] + 20 * m)) for x, w in weights.items() if x in t), i is None, i or 0))
        for rank, (score, unnamed, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1):
            yield item, rank, None if unnamed else i, -score


def test_rank_documents(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "DOCS_AT_ONCE", 16)
    monkeypatch.setattr(lexical_search, "QUESTIONS_AT_ONCE", 7)
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("Ab", "é", "9", "ño", "x") for b in range(40)]
    common = rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=5000)
    docs = [(i, rng.choice([" ", "-", "_"]).join(rng.choices(common, k=rng.choice([1, 5, 30, 400])))) for i in range(300)]
    docs += [(i, docs[7][1]) for i in range(300, 380)]  # copies
    docs += [(None, docs[8][1]), (9, docs[10][1]), (9, docs[10][1]), (500, None), (501, ""), (502, "?! ."), (503, "AB1 ab1 Éa")]
    questions = [(i, " ".join(rng.choices(words, k=rng.choice([1, 6, 25])))) for i in range(20)]
    questions += [(20, None), (21, ""), (22, "nowhere"), (3, docs[7][1]), (None, "ab1, AB1!")]
    frame = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, score string").repartition(5)
    asked = spark.createDataFrame([(i, t, 1) for i, t in questions], "item_id long, text string, rank int")
    for k in (1, 12):
        found = lexical_search.rank_documents(frame, asked, k).collect()
        order = lambda r: [(x is None, x or 0) for x in r]
        assert sorted(map(tuple, found), key=order) == sorted(plain_ranking(docs, questions, k), key=order)
    assert lexical_search.rank_documents(frame.limit(0), asked).count() == 0
    assert lexical_search.rank_documents(frame, asked.limit(0)).count() == 0

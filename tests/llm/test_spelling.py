"""Spelling variants against a plain-Python version."""

import random
import re
from collections import Counter

from pointsieve.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :])


def plain_groups(texts):
    counts = Counter(re.sub("[A-Z]", lambda c: c[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 2 * counts[w] else None for w, v in best.items()}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        yield word, form[word], root, counts[word], len(near[word]), counts.get(form[word])


def test_group_spellings(spark, monkeypatch):
    monkeypatch.setattr(spelling, "LETTERS_AT_ONCE", 2000)
    rng = random.Random(6)
    words = ["".join(rng.choice("abÉé") for _ in range(rng.choice([4, 5, 6, 7, 9]))) for _ in range(300)]
    words += ["Z" * n for n in (5, 6, 7, 8, 300, 301)] + ["inter" * 9 + end for end in ("", "s", "al", "ally")]
    texts = [rng.choice([" ", "×1", "\n"]).join(rng.choices(words, [4 ** rng.randint(0, 4) for _ in words], k=200)) for _ in range(60)]
    texts += [None, "", "12 !"] + ["gone, goné " * 2, "ßtraße ÷straße " * 3]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(4)
    found = [tuple(r) for r in spelling.group_spellings(docs).collect()]
    assert sorted(found) == sorted(plain_groups(texts))
    assert any(r[1] and r[2] != r[1] for r in found)  # chains occur
    assert spelling.group_spellings(docs.limit(0)).count() == 0

"""Removal of repeated passages against a plain-Python version, on small invented texts."""

import random
import re

import numpy as np
import pytest

from pointsieve.llm import substring_dedup
from pointsieve.llm.fm_index import FmIndex


def plain_kept(docs, window):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in docs}
    seen, out = set(), {}
    for i in sorted(words, key=lambda i: (i is not None, i)):
        own, removed = words[i], set()
        for at in range(len(own) - window + 1):
            run = tuple(own[at : at + window])
            if run in seen:
                removed |= set(range(at, at + window))
            seen.add(run)
        out[i] = (len(own), len(removed), " ".join(w for n, w in enumerate(own) if n not in removed))
    return out


def invented_texts(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}é" for i in range(400)]
    run = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passages = [run(n) for n in (7, 19, 20, 21, 45, 60)]
    texts = []
    for i in range(160):
        parts = [run(rng.randrange(30)) for _ in range(3)]
        for _ in range(rng.randrange(3)):
            parts.insert(rng.randrange(4), passages[min(rng.randrange(9), 5)])
        texts.append(rng.choice([" ", "\n", "  "]).join(w for p in parts for w in p))
    texts += [texts[3]] * 12 + [None, "", " ", "a", "the " * 300, "the " * 25, "x y " * 40, "z" * 30_000]
    return texts


@pytest.mark.parametrize("hot", [False, True])
def test_repeated_passages(spark, monkeypatch, hot):
    monkeypatch.setattr(substring_dedup, "HOT_LEAST", 8 if hot else 1000)
    texts = invented_texts(1 + hot)
    ids = random.Random(3).sample(range(1000), len(texts))
    docs = list(zip([None, *ids[1:]], texts))
    frame = spark.createDataFrame([(i, t, "clash", 1) for i, t in docs], "doc_id long, text string, first string, start int")
    found = {r.doc_id: tuple(r)[1:] for r in substring_dedup.drop_repeated_passages(frame).collect()}
    want = plain_kept(docs, 20)
    assert found == want and sum(n for _, n, _ in want.values()) > 3000
    assert substring_dedup.drop_repeated_passages(frame.limit(0)).count() == 0


def test_missing_and_repeated_ids(spark):
    text = lambda start, n=400: " ".join(f"word{i}" for i in range(start, start + n))
    rows = [(None, text(0)), (None, text(1000)), (1, text(2000)), (1, text(3000)), (1, text(3000)), (2, text(3000)), (3, text(0, 30)),
            (5, text(5000)), (5, text(5000) + " " + text(6000, 5))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = sorted(map(tuple, substring_dedup.drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed").collect()), key=str)
    assert {r for r in found if r[0] != 5} == {(None, 400, 0), (1, 400, 0), (2, 400, 400), (3, 30, 30)} and len(found) == len(rows)
    assert sorted(r[2] for r in found if r[0] == 5) == [0, 400]  # one of the two counts as the earlier one


def test_index_finds_all_repeats():
    rng = np.random.default_rng(1)
    sequence = np.append(rng.integers(1, 5, 3000), 0)
    starts = np.arange(3000 - 6)
    again, interval = FmIndex(sequence, 5, 6).repeated(sequence, starts, 6)
    runs = [tuple(sequence[s : s + 6]) for s in starts]
    counts = {r: runs.count(r) + (tuple(sequence[2994:3000]) == r) for r in set(runs)}
    assert again.tolist() == [s for s in starts if counts[runs[s]] > 1]
    assert len({(i, runs[a]) for a, i in zip(again, interval)}) == len(set(interval.tolist()))

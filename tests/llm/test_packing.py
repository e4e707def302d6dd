"""Packing into sequences: every token keeps its place, no capacity is exceeded, and little room is left."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pointsieve.llm import packing
from pointsieve.llm.packing import Capacity


def test_pieces_are_the_documents(spark):
    rng = random.Random(4)
    texts = [None, "", " ", "It's <|endoftext|> here", "naïve — 北京 ١٢٣\t\r\n  x", "a" * 5000, " " * 3000 + "end"]
    texts += ["".join(rng.choice("ab Zé1'!\n ") for _ in range(rng.randint(1, 400))) for _ in range(60)]
    docs = spark.createDataFrame([(i // 2, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, start string")
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        library = Tokenizer.from_file(path)
        rows = packing.cut_into_pieces(docs, path, 64).collect()
        found = []
        for r in rows:
            ids = np.frombuffer(r.ids, "<u4").tolist()
            if r.piece == 0:
                found.append((r.doc_id, []))
            assert (len(ids), len(found[-1][1])) == (r.length, r.start) and (r.piece == 0 or r.length == 64)
            found[-1][1].extend(ids)
        assert sorted(found) == sorted((i // 2, [*library.encode(t or "", add_special_tokens=False).ids, 0]) for i, t in enumerate(texts))
        assert len(rows) == sum(-(-len(ids) // 64) for _, ids in found)


@pytest.mark.parametrize("capacity", [Capacity(100), Capacity(100, documents=4), Capacity(100, 4, attention=5000)])
def test_sequences_hold_what_they_may(spark, monkeypatch, capacity):
    monkeypatch.setattr(packing, "PIECES_AT_ONCE", 1000)
    rng = random.Random(5)
    most = 70 if capacity.attention else 100
    lengths = [min(most, int(rng.expovariate(1 / 30)) + 1) for _ in range(3000)]
    pieces = spark.createDataFrame([(i // 2, n, "x") for i, n in enumerate(lengths)], "doc_id long, length long, offset string")
    rows = packing.pack_sequences(pieces, capacity).collect()
    assert sorted((r.doc_id, r.length) for r in rows) == sorted((i // 2, n) for i, n in enumerate(lengths))
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        held = sequences.setdefault(r.sequence_id, [])
        assert r.offset == sum(held)
        held.append(r.length)
    for held in sequences.values():
        assert sum(held) <= 100 and len(held) <= (capacity.documents or 100) and sum(n * n for n in held) <= (capacity.attention or 10**6)
    bound = max(sum(lengths) / 100, 3000 / (capacity.documents or 100), sum(n * n for n in lengths) / (capacity.attention or 10**6))
    assert len(sequences) <= bound * (1.01 if capacity == Capacity(100) else 1.25) + 3


def test_pieces_that_cannot_be_packed(spark):
    pieces = spark.createDataFrame([(1, 5), (2, None)], "doc_id long, length long")
    with pytest.raises(ValueError, match="1 pieces"):
        packing.pack_sequences(pieces, Capacity(10))
    with pytest.raises(ValueError, match="1 pieces"):
        packing.pack_sequences(pieces.where("length = 5"), Capacity(10, attention=24))
    assert packing.pack_sequences(pieces.limit(0), Capacity(10)).count() == 0
    assert packing.pack_sequences(pieces.where("length = 5").select(F.lit(10).cast("long").alias("length")), Capacity(10)).first().offset == 0

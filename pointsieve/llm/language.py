"""The language of texts, by the rank order of their most frequent letter sequences."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointsieve.session import ship_packages

#: Sequences kept of a text and of a language.
PROFILE = 300
#: Characters whose sequences are counted together when languages are learned.
CHARS_AT_ONCE = 1 << 20
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """True for the code point of every letter."""
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool)


def sequences(text: str) -> np.ndarray:
    """Every run of one to three letters, a word's edge counting as a letter, as a 63-bit number."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letter = np.concatenate([[False], _letters()[codes], [False]])
    codes = np.where(letter, np.concatenate([[0], codes, [0]]), 0).astype(np.int64)
    codes = codes[letter | np.concatenate([letter[1:], [False]]) | np.concatenate([[False], letter[:-1]])]
    two = codes[:-1] << 21 | codes[1:]
    return np.concatenate([codes[codes > 0], two[two > 0], two[:-1] << 21 | codes[2:]])


def most_frequent(text: str) -> np.ndarray:
    """A text's sequences by descending count, ties by their number."""
    found, counts = np.unique(sequences(text), return_counts=True)
    return found[np.argsort(-counts, kind="stable")[:PROFILE]]


class Profiles:
    """The ranked sequences of each language."""

    def __init__(self, ranked: dict[str, np.ndarray]):
        self.names = sorted(ranked)
        self.known = np.unique(np.concatenate([*ranked.values(), [np.int64(-1)]]))
        self.ranks = np.full((len(self.known), len(self.names)), -1)
        for column, name in enumerate(self.names):
            self.ranks[np.searchsorted(self.known, ranked[name]), column] = np.arange(len(ranked[name]))

    def guess(self, text: str | None) -> tuple[str, float]:
        """The nearest language and its share of all nearness, from 0 to 1."""
        own = most_frequent(text or "")
        if not len(own) or not self.names:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.known, own).clip(max=len(self.known) - 1)
        ranks = np.where((self.known[at] == own)[:, None], self.ranks[at], -1)
        away = np.where(ranks < 0, PROFILE, np.abs(ranks - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(away.argmin())
        return self.names[best], float(1 / ((away[best] + 1) / (away + 1)).sum())


def learn_profiles(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang") -> Profiles:
    """Rank each language's letter sequences over all rows that name a language.

    Counts are summed within tasks before they are shuffled; what reaches the
    driver is one short list per language.
    """
    ship_packages(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[str]] = {}
        size: dict[str, int] = {}

        def counted(lang: str) -> pa.RecordBatch:
            found, counts = np.unique(sequences(" ".join(waiting.pop(lang))), return_counts=True)
            size.pop(lang)
            return pa.record_batch([pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(counts)],
                                   names=["lang", "gram", "n"])

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                text = text.as_py()
                waiting.setdefault(lang, []).append(text)
                size[lang] = size.get(lang, 0) + len(text)
                if size[lang] >= CHARS_AT_ONCE:
                    yield counted(lang)
        for lang in list(waiting):
            yield counted(lang)

    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    counts = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= PROFILE).orderBy("lang", "rank").select("lang", "gram")
    ranked: dict[str, list[int]] = {}
    for lang, gram in top.collect():
        ranked.setdefault(lang, []).append(gram)
    return Profiles({lang: np.array(grams, np.int64) for lang, grams in ranked.items()})


def identify_languages(docs: DataFrame, profiles: Profiles, *, id_col: str = "doc_id", text_col: str = "text",
                       **more: Column) -> DataFrame:
    """One row per document: its id, the columns in `more`, `lang_pred` and `score` (0 to 1).

    The whole text is ranked; the language whose ranks lie nearest wins, ties
    by name. A null text and one without letters give `und` and 0.
    """
    spark = docs.sparkSession
    ship_packages(spark)
    known = spark.sparkContext.broadcast(profiles)

    @F.pandas_udf("lang_pred string, score double")
    def guess(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([known.value.guess(t) for t in texts], columns=["lang_pred", "score"])

    rows = docs.select(F.col(id_col), *(c.alias(n) for n, c in more.items()), guess(F.col(text_col)).alias("_found"))
    return rows.select(id_col, *more, "_found.lang_pred", "_found.score")

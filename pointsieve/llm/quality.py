"""Text quality by how well dictionaries of good and of bad text compress a document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointsieve.session import ship_packages

#: Labelled documents drawn for each label: half build its dictionary, half calibrate the score.
SAMPLE = 3000
#: Longer texts are not drawn into the sample, which bounds its size.
SAMPLE_CHARS = 50_000
DICTIONARY_BYTES = 112_640
#: Texts are compressed in pieces of this size, so that long ones do not become their own dictionary.
PIECE = 4096
LEVEL = 3


class QualityModel:
    """Two zstandard dictionaries and the weights that turn compressed sizes into a probability."""

    def __init__(self, good: bytes, bad: bytes, weights: np.ndarray | None = None, offset: float = 0.0):
        self.good, self.bad, self.weights, self.offset = good, bad, weights, offset
        self._sizes = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_sizes": None}

    def features(self, text: str | None) -> tuple[float, float]:
        """(bytes with the bad dictionary - bytes with the good one) / bytes of text, and how far the text shrinks.

        The second, the logarithm of the smaller compressed size / bytes of
        text, tells text that repeats itself, which either dictionary leaves as
        small. An empty text gives 0 and 0.
        """
        if self._sizes is None:
            import zstandard as zstd

            self._sizes = []
            for content in (self.bad, self.good):
                known = zstd.ZstdCompressionDict(content)
                known.precompute_compress(level=LEVEL)
                self._sizes.append(zstd.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False,
                                                       write_checksum=False, write_dict_id=False).compress)
        data = (text or "").encode("utf-8", "replace")
        if not data:
            return 0.0, 0.0
        pieces = [data[at : at + PIECE] for at in range(0, len(data), PIECE)]
        bad, good = (sum(len(size(p)) for p in pieces) for size in self._sizes)
        return (bad - good) / len(data), float(np.log(min(bad, good) / len(data)))

    def score(self, text: str | None) -> float:
        """The probability that a text is good."""
        total = self.offset if self.weights is None else self.offset + float(self.weights @ self.features(text))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> tuple[np.ndarray, float]:
    """Weights and offset of a logistic regression, by Newton's method on standardised features."""
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    design, weights = np.c_[(x - mean) / spread, np.ones(len(x))], np.zeros(x.shape[1] + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        curve = (design.T * (p * (1 - p))) @ design + penalty * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, design.T @ (y - p) - penalty * weights)
    return weights[:-1] / spread, float(weights[-1] - mean @ (weights[:-1] / spread))


def learn_quality(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> QualityModel:
    """Build the dictionaries and the calibration from labelled documents.

    At most SAMPLE documents of each label (1 good, 0 bad; others are ignored)
    are drawn by a hash of their id, without texts over SAMPLE_CHARS. The score
    is calibrated to the labels' true shares. Without documents of both labels
    every text gets the share of good labels (one half if there are none).
    """
    import zstandard as zstd

    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("good")).where("good in (0, 1)").distinct()
    shares = dict(labels.groupBy("good").count().collect())
    drawn = None
    for label in (0, 1):
        one = labels.where(F.col("good") == label).orderBy(F.xxhash64("id"), "id").limit(SAMPLE)
        drawn = one if drawn is None else drawn.union(one)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.length("text").between(1, SAMPLE_CHARS))
    rows = texts.join(F.broadcast(drawn), "id").select("id", "good", "text").toPandas()
    rows = rows.sort_values(["id", "text"])
    by = {label: rows.text[rows.good == label].tolist() for label in (0, 1)}
    prior = (shares.get(1, 0) + 0.5) / (sum(shares.values()) + 1)
    if min(map(len, by.values())) < 16:
        return QualityModel(b"", b"", None, float(np.log(prior / (1 - prior))))

    def dictionary(label: int) -> bytes:
        pieces = [data[at : at + PIECE] for t in by[label][::2] for data in [t.encode()] for at in range(0, len(data), PIECE)]
        try:
            return zstd.train_dictionary(DICTIONARY_BYTES, pieces, level=LEVEL).as_bytes()
        except zstd.ZstdError:  # too little text to choose from: all of it is the dictionary
            return b"".join(pieces)[-DICTIONARY_BYTES:]

    model = QualityModel(dictionary(1), dictionary(0))
    held = [(model.features(t), label) for label in (0, 1) for t in by[label][1::2]]
    x, y = (np.array(v, float) for v in zip(*held))
    model.weights, model.offset = fit_logistic(x, y)
    model.offset += float(np.log(prior / (1 - prior)) - np.log(y.mean() / (1 - y.mean())))
    return model


def score_quality(docs: DataFrame, model: QualityModel, *, text_col: str = "text") -> DataFrame:
    """`docs` with a column `score`: the probability, from 0 to 1, that the whole text is good.

    Null and empty texts get the score of a text that tells nothing. A column
    of that name in `docs` is replaced.
    """
    spark = docs.sparkSession
    ship_packages(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(t) for t in texts], dtype=float)

    return docs.withColumn("score", score(F.col(text_col)))

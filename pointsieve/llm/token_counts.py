"""Token counts of texts, kept in a cache so that no text is encoded twice."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.session import run_dir, ship_packages

CACHE_SCHEMA = "digest string, tokenizer string, n_tokens long"
#: Pieces whose counts one Python worker remembers; the frequent ones come first.
REMEMBERED_WORDS = 500_000


class TokenCounter:
    """Counts tokens as the tokenizer's own library does, without added special tokens.

    `name` tells the library: `.json` files are read by tokenizers, `.model`
    files by sentencepiece. Byte-level tokenizers that split texts before a
    space followed by other text encode each such piece on its own, so
    the counts of frequent pieces are remembered.
    """

    def __init__(self, name: str, content: bytes):
        self.pieces: dict[str, int] | None = None
        if name.endswith(".model"):
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_proto=content)
            self.encode = lambda texts: [len(x) for x in model.encode(texts, num_threads=1)]
            return
        from tokenizers import Tokenizer

        model = Tokenizer.from_str(content.decode())
        model.no_truncation()
        model.no_padding()
        self.encode = lambda texts: [len(x) for x in model.encode_batch_fast(texts, add_special_tokens=False)]
        told = json.loads(content)
        split = told.get("pre_tokenizer") or {}
        plain_specials = not any(" " in t["content"] or t["lstrip"] or t["rstrip"] or t["single_word"]
                                 for t in told.get("added_tokens", []))
        if (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
                and not told.get("normalizer") and plain_specials):
            self.pieces = {}

    def counts(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        if self.pieces is None:
            return self.encode(texts)
        known, out = self.pieces, []
        split = [_PIECES(text) for text in texts]
        first = self.encode([parts[0] for parts in split])
        for start, parts in zip(first, split):
            del parts[0]
            try:
                out.append(start + sum(map(known.__getitem__, parts)))
            except KeyError:
                new = list(set(parts).difference(known))
                found = dict(zip(new, self.encode([" " + piece for piece in new])))
                out.append(start + sum(known[p] if p in known else found[p] for p in parts))
                if len(known) < REMEMBERED_WORDS:
                    known.update(found)
        return out


#: Every later piece begins with the space that is taken out here.
_PIECES = re.compile(r" (?=\S)").split


@lru_cache(maxsize=1)
def _counter(name: str, content: bytes) -> TokenCounter:
    """The counter of this Python worker, kept from task to task with the pieces it remembers."""
    return TokenCounter(name, content)


def count_tokens(docs: DataFrame, tokenizer: str, *, cache: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: its id, `n_bytes` (UTF-8) and `n_tokens`; a null text counts as empty.

    `cache` is a folder of counts by digest of the text and of the tokenizer
    file; without one, a new folder in the cluster's shared storage is used.
    Texts with a stored count are not encoded. Of the rest, each distinct text
    is encoded once and its count appended to the cache. Repeated rows and ids
    are kept as they are; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_packages(spark)
    with open(tokenizer, "rb") as f:
        content = f.read()
    version = hashlib.sha256(content).hexdigest()
    cache = cache or run_dir(spark, "token-counts")
    text = F.coalesce(F.col(text_col), F.lit(""))
    new = docs.select(F.sha2(text, 256).alias("digest"), text.alias("text")).dropDuplicates(["digest"])
    if (known := _cached(spark, cache, version)) is not None:
        new = new.join(known, "digest", "left_anti")
    model = spark.sparkContext.broadcast((tokenizer, content))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(*model.value)
        for batch in batches:
            counts = counter.counts(batch["text"].to_pylist())
            yield pa.record_batch([batch["digest"], pa.array([version] * len(counts), pa.string()),
                                   pa.array(counts, pa.int64())], names=["digest", "tokenizer", "n_tokens"])

    new.mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache)
    sizes = docs.select(F.col(id_col), F.sha2(text, 256).alias("_digest"), F.octet_length(text).cast("long").alias("n_bytes"))
    counts = _cached(spark, cache, version).withColumnRenamed("digest", "_digest")
    return sizes.join(counts, "_digest").select(id_col, "n_bytes", "n_tokens")


def _cached(spark, cache: str, version: str) -> DataFrame | None:
    """Stored counts of one tokenizer, one row per digest; None before the first write."""
    path = spark._jvm.org.apache.hadoop.fs.Path(cache)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return None
    rows = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    return rows.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

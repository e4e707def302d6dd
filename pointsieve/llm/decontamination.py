"""Test items found inside training documents, by MinHash containment search and an exact check."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.llm.words import Words, alphanumeric_words, slices
from pointsieve.session import ship_packages

#: Bytes of item text that are broadcast together.
ITEMS_AT_ONCE = 16 << 20
#: Sketch values beyond those that a match may miss.
SPARE = 4


class ItemIndex:
    """MinHash sketches of short items, partitioned by their number of shingles.

    A document that contains the share `least` of an item's n shingles misses
    at most (1 - least) * n of them. The sketch of an item is the smallest
    hashes of its shingles: in each size partition (sizes up to 8, 16, 32, ...)
    as many as its largest item may miss, and a few spare ones. So a matching
    document always holds some of them, and most others hold none.

    A shingle is a run of `k` words; an item with fewer words is one shingle.
    """

    def __init__(self, texts: pa.Array, k: int, least: float):
        self.least = least
        self.shingles: list[set[bytes]] = []
        self.hashes: list[np.ndarray] = []
        self.lengths: set[int] = set()
        keys, items, self.needed = [], [], []
        for _, part in slices(pc.utf8_lower(texts)):
            words = alphanumeric_words(part)
            hashes, lengths = words.hashes(), np.minimum(words.counts(), k)
            runs = {n: words.grams(hashes, n) for n in np.unique(lengths[lengths > 0]).tolist()}
            bounds = {n: np.searchsorted(at, words.first) for n, (at, _) in runs.items()}
            self.lengths.update(runs)
            for i, n in enumerate(lengths.tolist()):
                at, grams = (x[bounds[n][i] : bounds[n][i + 1]] for x in runs[n]) if n else (hashes[:0], hashes[:0])
                own = np.unique(grams)
                largest = 8 << max(0, math.ceil(math.log2(max(len(own), 1) / 8)))
                sketch = own[: self.may_miss(largest) + SPARE]
                self.needed.append(len(sketch) - self.may_miss(len(own)))
                keys.append(sketch)
                items.append(np.full(len(sketch), len(self.hashes)))
                self.hashes.append(own)
                self.shingles.append({b" ".join(words.spelled(w, w + n)) for w in at})
        keys, items = (np.concatenate(x) if x else np.empty(0, t) for x, t in ((keys, np.uint64), (items, np.int64)))
        order = np.argsort(keys, kind="stable")
        self.keys, self.items, self.needed = keys[order], items[order], np.array(self.needed, np.int64)
        bits = max(16, len(keys).bit_length() + 5)
        self.shift = np.uint64(64 - bits)
        self.seen = np.zeros(1 << bits, bool)
        self.seen[self.keys >> self.shift] = True

    def may_miss(self, n: int) -> int:
        return math.floor(n * (1 - self.least) + 1e-9)

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """(text, item, shared shingles) of every item contained to the least share."""
        words = alphanumeric_words(texts)
        hashes = words.hashes()
        for length in sorted(self.lengths):
            yield from self._search(words, hashes, length)

    def _search(self, words: Words, hashes: np.ndarray, length: int) -> Iterator[tuple[int, int, int]]:
        """The items whose shingles are runs of `length` words."""
        at, grams = words.grams(hashes, length)
        hit = np.flatnonzero(self.seen[grams >> self.shift])
        low, high = (np.searchsorted(self.keys, grams[hit], side) for side in ("left", "right"))
        times = high - low
        entry = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        text = np.repeat(words.text_of(at[hit]), times)
        text, entry = np.unique(np.array([text, entry]), axis=1)
        pairs, held = np.unique(np.array([text, self.items[entry]]), axis=1, return_counts=True)
        bounds = np.searchsorted(at, words.first)
        for text, item in pairs[:, held >= self.needed[pairs[1]]].T.tolist():
            own = slice(bounds[text], bounds[text + 1])
            same = at[own][np.isin(grams[own], self.hashes[item])]
            shared = self.shingles[item] & {b" ".join(words.spelled(w, w + length)) for w in same}
            if len(shared) >= len(self.shingles[item]) - self.may_miss(len(self.shingles[item])):
                yield text, item, len(shared)


def contained_items(docs: DataFrame, items: DataFrame, *, words: int = 5, least: float = 0.8, id_col: str = "doc_id",
                    text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document and test item that it holds: both ids, `n_shingles`, `n_shared` and `containment`.

    A document holds an item if at least the share `least` of the item's
    distinct runs of `words` words occur in it, anywhere and in any case; words
    are runs of letters, marks and digits of any script. An item with fewer
    words is one run of its own length, and one without words matches nothing;
    null texts are empty; repeated rows are reported each.
    Items are broadcast in blocks of bounded size, and every block is searched
    for in all documents. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_packages(spark)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // ITEMS_AT_ONCE))
    schema = (f"`{id_col}` {docs.schema['id'].dataType.simpleString()}, `{item_col}` "
              f"{items.schema['item'].dataType.simpleString()}, n_shingles long, n_shared long, containment double")
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
        index = ItemIndex(part["text"].combine_chunks(), words, least)
        one = docs.mapInArrow(_searcher(spark.sparkContext.broadcast((index, part["item"].combine_chunks())), schema), schema)
        found = one if found is None else found.union(one)
    return found


def _searcher(shared, schema: str):
    """A function for mapInArrow that looks for the broadcast items."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, names = shared.value
        for batch in batches:
            rows = [(start + text, item, n) for start, texts in slices(batch["text"])
                    for text, item, n in index.search(pc.utf8_lower(texts))]
            text, item, n = (np.array(x, np.int64) for x in (zip(*rows) if rows else ([], [], [])))
            size = np.array([len(s) for s in index.shingles], np.int64)[item]
            yield pa.record_batch([batch["id"].take(pa.array(text)), names.take(pa.array(item)), pa.array(size),
                                   pa.array(n), pa.array(n / np.maximum(size, 1))],
                                  names=["id", "item", "n_shingles", "n_shared", "containment"])

    return run

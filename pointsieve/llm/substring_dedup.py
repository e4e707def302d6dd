"""Removal of passages that stand earlier in the corpus, by FM-indexes over shards of the repeated text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.llm.fm_index import FmIndex
from pointsieve.llm.stored import stored
from pointsieve.llm.words import Words, slices
from pointsieve.session import ship_packages

#: Words whose smallest hash within a window decides the window's shard.
ANCHOR = 5
#: Words that one index holds.
SHARD_WORDS = 500_000
#: An anchor with more than this share of all pieces is split by whole windows; so there are at most 1,000 such anchors.
HOT_SHARE = 0.001
#: Rarer anchors are never hot.
HOT_LEAST = 1000


class Pieces:
    """A run of texts cut into pieces: neighbouring windows of one text with the same anchor.

    Equal windows have equal anchors wherever they stand, so all occurrences
    of a window lie in pieces of one anchor. `first` and `count` are a piece's
    windows, numbered by their first word over all texts of the run. `repeats`
    marks pieces that hold their anchor more than once, and so may repeat themselves.
    """

    def __init__(self, texts: pa.Array, window: int):
        self.words = words = Words(texts)
        self.hashes = words.hashes()
        anchor = min(ANCHOR, window)
        at, grams = words.grams(self.hashes, anchor)
        least = np.full(len(self.hashes) + window, np.iinfo(np.uint64).max)
        least[at] = grams
        alone = least.copy()
        reach, need = 1, window - anchor + 1
        while reach < need:  # least[i] covers the grams from i to i + reach - 1
            step = min(reach, need - reach)
            least[:-step] = np.minimum(least[:-step], least[step:])
            reach += step
        last = np.repeat(words.first[1:], words.counts())
        self.windows = np.flatnonzero(np.arange(len(last)) + window <= last)
        key, text = least[self.windows], words.text_of(self.windows)
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
        starts = np.flatnonzero(new)
        self.first, self.key, self.text = self.windows[starts], key[starts].view(np.int64), text[starts]
        self.count = np.diff(np.append(starts, len(key)))
        self.start = self.first - words.first[self.text]
        within = np.arange(need)
        left = self.first + (alone[self.first[:, None] + within] == key[starts][:, None]).argmax(axis=1)
        last = self.first + self.count + need - 2
        right = last - (alone[last[:, None] - within] == key[starts][:, None]).argmax(axis=1)
        self.repeats = left != right


def drop_repeated_passages(docs: DataFrame, *, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, `n_words`, `n_removed` and `kept_text`, its other words joined by one space.

    A word is removed if a run of `window` words that covers it also starts
    earlier: in a document with a smaller id, or earlier in the same one. Runs
    are compared as the texts stand, not after other removals. Ids are whole
    numbers; a null id comes before all others. Null texts have no words. Of
    different texts that share an id, or have none, the one with the smaller hash
    is the earlier one; rows equal in id and text do not count as earlier
    than each other. Other columns are ignored.

    Texts are cut into pieces that are found again wherever the text repeats
    (see Pieces). Pieces with an anchor of their own cannot repeat and are left
    alone. The distinct others go to shards by their anchor, where an FM-index
    tells which windows stand earlier.
    """
    spark = docs.sparkSession
    ship_packages(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    docs = docs.withColumn("doc", F.xxhash64("id", "text"))  # tells rows apart whose ids are missing or repeated
    seen = docs.mapInArrow(_anchors(window), "key long, doc long, start int").groupBy("key").agg(
        F.count("*").alias("n"), F.max("doc").alias("doc"), F.max("start").alias("start"))
    seen = seen.where((F.col("n") == 1) | (F.col("n") >= HOT_LEAST)).withColumn("key", F.when(F.col("n") > 1, F.col("key")))
    seen = stored(seen, "anchors")
    total = seen.agg(F.sum("n")).first()[0] or 0
    hot = [r.key for r in seen.where(F.col("n") > max(HOT_LEAST, HOT_SHARE * total)).select("key").collect()]

    alone = seen.where("n = 1").groupBy("doc").agg(F.collect_list("start").alias("alone"))
    known = docs.join(alone, "doc", "left")
    doubtful = known.mapInArrow(_doubtful(window, np.array(hot, np.int64)), "key long, piece string, id long, doc long, start int")
    distinct = doubtful.groupBy("key", "piece").agg(F.min(F.struct("id", "doc", "start")).alias("at")).select("key", "piece", "at.*")
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    earliest = distinct.repartition(shards, "key").sortWithinPartitions("key").mapInArrow(_earliest(window), "doc long, first array<int>")
    earliest = earliest.groupBy("doc").agg(F.flatten(F.collect_list("first")).alias("first"))
    known = known.join(earliest, "doc", "left").select("id", "text", "alone", "first")
    kept = known.mapInArrow(_kept(window), "id long, n_words long, n_removed long, kept_text string")
    return kept.withColumnRenamed("id", id_col)


def _anchors(window: int):
    """The anchor and place of every piece, twice for one that may repeat itself."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch["text"]):
                p = Pieces(texts, window)
                each = np.repeat(np.arange(len(p.key)), 1 + p.repeats)
                yield pa.record_batch([pa.array(p.key[each]), batch["doc"].take(pa.array(row + p.text[each])), pa.array(p.start[each], pa.int32())],
                                      names=["key", "doc", "start"])

    return run


def _marked(p: Pieces, lists: pa.Array, places: np.ndarray) -> np.ndarray:
    """Which of the places (word numbers of the run) are named in their text's list of places."""
    sizes = np.diff(lists.offsets.to_numpy())
    named = np.repeat(p.words.first[:-1], sizes) + lists.flatten().to_numpy()
    out = np.zeros(len(p.hashes) + 1, bool)
    out[named] = True
    return out[places]


def _lists(column: pa.Array, row: int, n: int) -> pa.Array:
    """The lists of some rows, null as empty."""
    return pa.array([x or [] for x in column.slice(row, n).to_pylist()], pa.list_(pa.int32()))


def _doubtful(window: int, hot: np.ndarray):
    """The pieces whose anchor occurs again; those of a hot anchor window by window, with the window's hash as anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch["text"]):
                p = Pieces(texts, window)
                again = ~_marked(p, _lists(batch["alone"], row, len(texts)), p.first)
                split = again & np.isin(p.key, hot)
                whole = again & ~split
                at, hashes = p.words.grams(p.hashes, window)
                single = np.repeat(split, p.count)
                first = np.concatenate([p.first[whole], at[single]])
                last = np.concatenate([(p.first + p.count)[whole] + window - 2, at[single] + window - 1])
                key = np.concatenate([p.key[whole], hashes[single].view(np.int64)])
                data = p.words.data.tobytes()
                pieces = [data[a:b] for a, b in zip(p.words.starts[first].tolist(), p.words.ends[last].tolist())]
                text = p.words.text_of(first)
                rows = pa.array(row + text)
                yield pa.record_batch([pa.array(key), pa.array(pieces, pa.binary()).cast(pa.string()), batch["id"].take(rows),
                                       batch["doc"].take(rows), pa.array(first - p.words.first[text], pa.int32())],
                                      names=["key", "piece", "id", "doc", "start"])

    return run


def first_occurrences(pieces: pa.Array, order: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(piece, window of its document) of every window that stands nowhere earlier in the shard; `order` ranks each piece's document."""
    parts = [Words(texts) for _, texts in slices(pieces, 1 << 62)]
    words = parts[0]
    counts = words.counts()
    known, symbols = np.unique(words.hashes(), return_inverse=True)
    piece = np.repeat(np.arange(len(counts)), counts)
    sequence = np.zeros(len(symbols) + len(counts), np.int64)
    place = np.arange(len(symbols)) + piece  # a 0 follows every piece
    sequence[place] = symbols + 1
    last = np.repeat(words.first[1:], counts)
    at = np.flatnonzero(np.arange(len(last)) + window <= last)
    piece, number = piece[at], at - words.first[piece[at]] + starts[piece[at]]
    index = FmIndex(sequence, len(known) + 1, window)
    again, interval = index.repeated(sequence, place[at], window)
    sorted_ = np.lexsort((number[again], order[piece[again]], interval))
    later = np.zeros(len(at), bool)
    same = np.diff(interval[sorted_]) == 0
    later[again[sorted_[1:][same]]] = True
    return piece[~later], number[~later]


def _earliest(window: int):
    """For each piece the windows that stand nowhere earlier; rows come sorted by anchor."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        waiting, words = [], 0
        for batch in batches:
            waiting.append(batch)
            words += batch["piece"].nbytes // 6
            if words >= SHARD_WORDS:
                table = pa.Table.from_batches(waiting).combine_chunks()
                keys = table["key"].to_numpy()
                cut = int(np.searchsorted(keys, keys[-1]))  # the last anchor may go on
                if cut:
                    yield table.slice(0, cut)
                waiting, words = table.slice(cut).to_batches(), 0
        if waiting:
            yield pa.Table.from_batches(waiting)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in shards(batches):
            if not len(table):
                continue
            ids = table["id"].fill_null(np.iinfo(np.int64).min).to_numpy()
            docs = np.lexsort((table["doc"].to_numpy(), ids))
            order = np.empty(len(docs), np.int64)
            new = (np.diff(ids[docs]) != 0) | (np.diff(table["doc"].to_numpy()[docs]) != 0)
            order[docs] = np.concatenate([[0], np.cumsum(new)])
            piece, number = first_occurrences(table["piece"].combine_chunks(), order, table["start"].to_numpy(), window)
            offsets = np.searchsorted(piece, np.arange(len(table) + 1))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(number, pa.int32()))
            yield pa.record_batch([table["doc"].combine_chunks(), lists], names=["doc", "first"])

    return run


def _kept(window: int):
    """What is left of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch["text"]):
                p = Pieces(texts, window)
                alone = _marked(p, _lists(batch["alone"], row, len(texts)), p.first)
                first = _marked(p, _lists(batch["first"], row, len(texts)), p.windows)
                later = p.windows[~(np.repeat(alone, p.count) | first)]
                edges = np.zeros(len(p.hashes) + 1, np.int64)
                np.add.at(edges, later, 1)
                np.add.at(edges, later + window, -1)
                removed = np.cumsum(edges)[:-1] > 0
                bounds, total = p.words.first, np.concatenate([[0], np.cumsum(removed)])
                n_removed, out = np.diff(total[bounds]), []
                for text, n, a, b in zip(texts, n_removed.tolist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                    words = text.as_py().encode().split()
                    out.append(b" ".join([words[i] for i in np.flatnonzero(~removed[a:b])] if n else words))
                yield pa.record_batch([batch["id"].slice(row, len(texts)), pa.array(np.diff(bounds)), pa.array(n_removed),
                                       pa.array(out, pa.binary()).cast(pa.string())],
                                      names=["id", "n_words", "n_removed", "kept_text"])

    return run

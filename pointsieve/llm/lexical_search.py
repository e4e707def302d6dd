"""Ranked word search: bit-sliced signatures bound every score, and only documents that may rank are scored exactly."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from pointsieve.llm.stored import stored
from pointsieve.llm.words import ALPHANUMERIC, Words, mixed, slices
from pointsieve.session import run_dir, ship_packages

#: A word that occurs this often sets the bits of this level and of those below.
LEVELS = np.array([1, 2, 4, 8, 16])
#: Bits that an entry sets, and slices for each entry of the largest document of a block.
BITS, SLICES_PER_ENTRY = 4, 8
#: A block is written when it holds so many documents or entries.
DOCS_AT_ONCE, ENTRIES_AT_ONCE = 1024, 1 << 20
#: Questions whose terms are broadcast together.
QUESTIONS_AT_ONCE = 1024
#: Candidate texts that may be broadcast: 8 bytes each and 4 for every question that they may answer.
CANDIDATES_TO_BROADCAST = 1_000_000

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_INDEX = "docs long, terms long, texts binary, sizes binary, slices binary, vocabulary binary, held binary"


def terms_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(terms with repeats per text, text, term, occurrences); the last three have an entry for each distinct term of a text.

    Terms are runs of ASCII letters, ASCII digits and other characters beyond
    ASCII, with only A to Z lower-cased, as 64-bit hashes.
    """
    words = Words(texts, ALPHANUMERIC)
    words.data = _LOWER[words.data]
    term, text = words.hashes(), np.repeat(np.arange(len(texts)), words.counts())
    order = np.lexsort((term, text))
    term, text = term[order], text[order]
    first = np.flatnonzero(np.r_[True, (term[1:] != term[:-1]) | (text[1:] != text[:-1])] if len(term) else [])
    return words.counts(), text[first], term[first], np.diff(np.append(first, len(term)))


class Corpus(NamedTuple):
    """Documents with at least one term, and all their terms with repeats."""

    docs: int
    terms: int

    def damping(self, size: np.ndarray) -> np.ndarray:
        """How much the length of a document counts against its terms; 100 for the average length."""
        return 50 + 50 * size * self.docs // max(self.terms, 1)

    def weights(self, held: np.ndarray) -> np.ndarray:
        """A term's weight from the number of documents that hold it."""
        return np.floor(1000 * np.log((2.0 * self.docs + 2) / (2.0 * held + 1))).astype(np.int64)


def gain(times: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """What a term's weight is multiplied by if it occurs `times` often: more for each time, up to a million."""
    return 1_000_000_000 * times // (1000 * times + 20 * damping)


# ---- The index ----

def slice_numbers(terms: np.ndarray, level: int, slices_there: int) -> np.ndarray:
    """The slices that hold the bits of each term at a level."""
    h = mixed(terms + np.uint64(level << 56))
    step = (h >> np.uint64(32)) | np.uint64(1)
    return ((h[:, None] + step[:, None] * np.arange(BITS, dtype=np.uint64)) >> np.uint64(8)) % np.uint64(slices_there)


def _block(docs: list[tuple], entries: int) -> pa.RecordBatch:
    """One row of the index: for each slice a bitmap over the documents, and all terms with the number of documents that hold them."""
    texts, sizes, terms, times = zip(*docs)
    owner, term, often = np.repeat(np.arange(len(docs)), [len(t) for t in terms]), np.concatenate(terms), np.concatenate(times)
    bits = np.zeros((entries * SLICES_PER_ENTRY, len(docs)), bool)
    for level, least in enumerate(LEVELS):
        at = np.flatnonzero(often >= least)
        bits[slice_numbers(term[at], level, len(bits)), owner[at, None]] = True
    vocabulary, held = np.unique(term, return_counts=True)
    raw = [np.array(texts, np.int64), np.array(sizes, np.int64), np.packbits(bits, axis=1), vocabulary, held.astype(np.uint32)]
    return pa.record_batch([pa.array([len(docs)]), pa.array([sum(sizes)]), *(pa.array([x.tobytes()], pa.binary()) for x in raw)],
                           names=["docs", "terms", "texts", "sizes", "slices", "vocabulary", "held"])


def build_index(texts: DataFrame) -> DataFrame:
    """The signatures of all texts (`key`, `text`), in blocks of documents of similar size.

    Documents without terms are left out, as they can never be found.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = defaultdict(list)
        for batch in batches:
            for at, part in slices(batch["text"]):
                sizes, text, term, often = terms_of(part)
                keys, edges = batch["key"].slice(at, len(part)).to_numpy(), np.searchsorted(text, np.arange(len(part) + 1))
                entries = np.bincount(text, (often[:, None] >= LEVELS).sum(axis=1), len(part)).astype(int)
                for i in np.flatnonzero(sizes).tolist():
                    most = max(8, 1 << (int(entries[i]) - 1).bit_length())
                    a, b = edges[i], edges[i + 1]
                    waiting[most].append((keys[i], int(sizes[i]), term[a:b].copy(), often[a:b].copy()))
                    if len(waiting[most]) >= min(DOCS_AT_ONCE, max(1, ENTRIES_AT_ONCE // most)):
                        yield _block(waiting.pop(most), most)
        for most, docs in waiting.items():
            yield _block(docs, most)

    return texts.mapInArrow(run, _INDEX)


# ---- Questions ----

class Questions:
    """The distinct terms of several questions, and their weights once they are known."""

    def __init__(self, texts: pa.Array):
        _, text, term, _ = terms_of(texts)
        self.terms, self.member = np.unique(term, return_inverse=True)
        #: Numbers of the questions that have terms, and where the terms of each begin in `member`.
        self.numbers, self.first = np.unique(text, return_index=True)
        self.weights = np.zeros(len(self.terms), np.int64)

    def each(self) -> Iterator[tuple[int, np.ndarray]]:
        """(position, its terms) of each question."""
        return enumerate(np.split(self.member, self.first[1:]))


class _Block:
    """A row of the index in a task."""

    def __init__(self, row: dict):
        self.texts, self.sizes = np.frombuffer(row["texts"], np.int64), np.frombuffer(row["sizes"], np.int64)
        self.slices = np.frombuffer(row["slices"], np.uint8).reshape(-1, -(-len(self.texts) // 8))
        self.vocabulary = np.frombuffer(row["vocabulary"], np.uint64)

    def most(self, questions: Questions, corpus: Corpus) -> np.ndarray:
        """A bound for the score of every document (column) and question (row), never too low."""
        at = np.searchsorted(self.vocabulary, questions.terms)
        there = np.flatnonzero((self.vocabulary[np.minimum(at, len(self.vocabulary) - 1)] == questions.terms) & (questions.weights > 0))
        damping, before = corpus.damping(self.sizes), 0
        gains = np.zeros((len(questions.terms), len(self.texts)), np.float32)
        maps, rows = np.uint8(255), there
        for level in range(len(LEVELS)):
            maps = maps & np.bitwise_and.reduce(self.slices[slice_numbers(questions.terms[rows], level, len(self.slices))], axis=1)
            some = maps.any(axis=1)
            maps, rows = maps[some], rows[some]
            last = level + 1 == len(LEVELS)
            most = np.full(len(damping), 1_000_000) if last else gain(LEVELS[level + 1] - 1, damping)
            gains[rows] += np.unpackbits(maps, axis=1, count=len(damping)) * (most - before).astype(np.float32)
            before = most
        weights = questions.weights.astype(np.float32)
        bounds = np.array([weights[terms] @ gains[terms] for _, terms in questions.each()])
        return bounds.reshape(len(questions.numbers), len(damping)) * np.float32(1 + 1e-4)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield _Block({name: batch[name][i].as_py() for name in ("texts", "sizes", "slices", "vocabulary")})


def _weigh(index: DataFrame, questions: Questions, corpus: Corpus) -> None:
    """Set the terms' weights from the vocabularies of all blocks."""
    asked = index.sparkSession.sparkContext.broadcast(questions.terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, total = asked.value, np.zeros(len(asked.value), np.int64)
        for batch in batches:
            for vocabulary, held in zip(batch["vocabulary"].to_pylist(), batch["held"].to_pylist()):
                vocabulary = np.frombuffer(vocabulary, np.uint64)
                at = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
                total += np.where(vocabulary[at] == terms, np.frombuffer(held, np.uint32)[at], 0)
        yield pa.record_batch([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], names=["term", "held"])

    found = index.select("vocabulary", "held").mapInArrow(run, "term long, held long").groupBy("term").agg(F.sum("held").alias("held")).toArrow()
    held = np.zeros(len(questions.terms), np.int64)
    held[found["term"].to_numpy()] = found["held"].to_numpy()
    questions.weights = corpus.weights(held)


# ---- Search ----

def _hopeful(index: DataFrame, asked: Broadcast, k: int | None) -> DataFrame:
    """(question, key): each task's k texts with the highest bounds, or without k all whose bound reaches the question's `floor`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        questions, corpus, floor = asked.value
        best = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        for block in _blocks(batches):
            bounds = block.most(questions, corpus)
            if k is not None and bounds.shape[1] > k:
                bounds = np.where(bounds >= -np.partition(-bounds, k - 1, axis=1)[:, k - 1 : k], bounds, 0)
            q, d = np.nonzero((bounds > 0) & (bounds >= floor[:, None]))
            if k is None:
                yield pa.record_batch([pa.array(q, pa.int32()), pa.array(block.texts[d])], names=["question", "key"])
                continue
            best = [np.concatenate(pair) for pair in zip(best, (q, block.texts[d], bounds[q, d]))]
            order = np.lexsort((-best[2], best[0]))
            order = order[np.arange(len(order)) - np.searchsorted(best[0][order], best[0][order]) < k]
            best = [x[order] for x in best]
        if k is not None:
            yield pa.record_batch([pa.array(best[0], pa.int32()), pa.array(best[1])], names=["question", "key"])

    columns = index.select("texts", "sizes", "slices", "vocabulary")
    return columns.mapInArrow(run, "question int, key long").distinct()


def _score(texts: DataFrame, hopeful: DataFrame, asked: Broadcast, k: int) -> DataFrame:
    """(question, rank, id, score): the k best of all documents whose text is a candidate, by exact scores."""
    wanted = stored(hopeful.groupBy("key").agg(F.collect_list("question").alias("questions")), "candidates")
    if wanted.count() <= CANDIDATES_TO_BROADCAST:
        wanted = F.broadcast(wanted)
    rows = texts.join(wanted, "key").select("id", "text", "questions")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        questions, corpus, _ = asked.value
        for batch in batches:
            found = [np.empty((3, 0), np.int64)]
            for at, part in slices(batch["text"]):
                sizes, text, term, often = terms_of(part)
                place = np.minimum(np.searchsorted(questions.terms, term), len(questions.terms) - 1)
                known = questions.terms[place] == term
                text, place, often = text[known], place[known], often[known]
                gains = gain(often, corpus.damping(sizes)[text]) * questions.weights[place]
                edges = np.searchsorted(text, np.arange(len(part) + 1))
                for i in range(len(part)):
                    value = np.zeros(len(questions.terms), np.int64)
                    value[place[edges[i] : edges[i + 1]]] = gains[edges[i] : edges[i + 1]]
                    scores = np.add.reduceat(value[questions.member], questions.first)
                    q = batch["questions"][at + i].values.to_numpy()
                    found.append(np.array([q, np.full(len(q), at + i), scores[q]]))
            q, row, score = np.concatenate(found, axis=1)
            by_id = pc.rank(batch["id"], tiebreaker="first").to_numpy()
            order = np.lexsort((by_id[row], -score, q))
            q, row, score = q[order], row[order], score[order]
            keep = (np.arange(len(q)) - np.searchsorted(q, q) < k) & (score > 0)
            yield pa.record_batch([pa.array(q[keep], pa.int32()), batch["id"].take(pa.array(row[keep])), pa.array(score[keep])],
                                  names=["question", "id", "score"])

    schema = StructType().add("question", IntegerType()).add("id", texts.schema["id"].dataType).add("score", LongType())
    rank = F.row_number().over(Window.partitionBy("question").orderBy(F.desc("score"), F.asc_nulls_last("id")))
    return rows.mapInArrow(run, schema).withColumn("rank", rank).where(F.col("rank") <= k).select("question", "rank", "id", "score")


def rank_documents(docs: DataFrame, questions: DataFrame, k: int = 50, *, id_col: str = "doc_id", text_col: str = "text",
                   question_col: str = "item_id", question_text: str = "text") -> DataFrame:
    """The k documents with the highest scores for each question: the question's id, `rank` (from 1), the document's id and `score`.

    A document's score sums over the question's distinct terms: rare terms
    weigh more, repeats add ever less, and long documents count their terms
    less. All is in whole numbers, so results are the same everywhere. Equal
    scores go by ascending id, null ids last. Documents with score 0 are never
    returned, so a question can have fewer rows, or none.

    Every document gets a signature: bits for each of its terms, and more for
    repeated ones, stored as bitmaps over the documents of a block. Bitmaps can
    only claim too much, so weighted sums over them bound every score from above.
    The texts with the highest bounds are scored first; then all whose bound
    reaches the k-th best of those scores. Equal texts are looked up once.

    Null and empty texts have no terms. Rows that share an id, among documents
    or questions, are ranked on their own. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_packages(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("key"))
    index = stored(build_index(texts.select("key", "text")), "signatures")
    corpus = Corpus(*(x or 0 for x in index.agg(F.sum("docs"), F.sum("terms")).first()))
    asking = stored(questions.select(F.col(question_col).alias("asker"), F.col(question_text).alias("text"),
                                     F.monotonically_increasing_id().alias("row")), "questions")
    schema = StructType([StructField(question_col, asking.schema["asker"].dataType), StructField("rank", IntegerType()),
                         StructField(id_col, texts.schema["id"].dataType), StructField("score", LongType())])
    out = run_dir(spark, "ranked")
    spark.createDataFrame([], schema).write.parquet(out)
    blocks = -(-asking.count() // QUESTIONS_AT_ONCE)
    for block in range(blocks):
        part = asking.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == block).toArrow()
        asked = Questions(pc.fill_null(part["text"].combine_chunks().cast(pa.large_string()), ""))
        if not len(asked.terms) or not corpus.docs:
            continue
        found = _answer(index, corpus, texts, asked, k)
        askers = pa.table({"question": pa.array(range(len(asked.numbers)), pa.int32()), "asker": part["asker"].take(pa.array(asked.numbers))})
        found = found.join(spark.createDataFrame(askers), "question")
        found.select(F.col("asker").alias(question_col), "rank", F.col("id").alias(id_col), "score").write.mode("append").parquet(out)
    return spark.read.schema(schema).parquet(out)


def _answer(index: DataFrame, corpus: Corpus, texts: DataFrame, questions: Questions, k: int) -> DataFrame:
    """(question, rank, id, score) for one block of questions."""
    share = index.sparkSession.sparkContext.broadcast
    _weigh(index, questions, corpus)
    floor = np.zeros(len(questions.numbers), np.float32)
    asked = share((questions, corpus, floor))
    first = _score(texts, _hopeful(index, asked, k), asked, k)
    last = first.where(F.col("rank") == k).select("question", "score").toArrow()
    floor[last["question"].to_numpy()] = last["score"].to_numpy()
    asked = share((questions, corpus, floor))
    return _score(texts, _hopeful(index, asked, None), asked, k)

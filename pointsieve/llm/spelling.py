"""Groups of spelling variants: words that differ by one inserted, deleted or replaced letter."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.llm.stored import stored
from pointsieve.llm.words import slices
from pointsieve.session import ship_packages

LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Lower case for A to Z only.
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
#: Words that share all but one stretch of about this many letters are compared; long words have at most MOST_STRETCHES.
STRETCH, MOST_STRETCHES = 4, 8
#: Letters compared at once in a task.
LETTERS_AT_ONCE = 1 << 19


def count_words(docs: DataFrame, *, text_col: str = "text", letters: str = LETTERS) -> DataFrame:
    """(word, n): how often each maximal run of `letters` occurs in all texts, after A to Z are lower-cased. A null text has none."""
    ship_packages(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, counts = re.compile(letters).findall, Counter()
        flush = lambda: pa.record_batch([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])
        for batch in batches:
            for _, texts in slices(batch["text"]):
                for text in texts.to_pylist():
                    counts.update(find(text))
                if len(counts) > 500_000:
                    yield flush()
                    counts.clear()
        yield flush()

    found = docs.select(F.col(text_col).alias("text")).mapInArrow(run, "word string, n long")
    upper = "".join(map(chr, LOWER))
    return found.groupBy(F.translate("word", upper, upper.lower()).alias("word")).agg(F.sum("n").alias("n"))


# ---- Near words in one sorted list ----

class SortedList:
    """Groups of words in sorted order, as the levels of what neighbours in the list have in common.

    `starts[d]` are the places in the list where a new prefix of d letters (or
    a new group) begins, so that words with a common prefix form one range.
    """

    def __init__(self, groups: np.ndarray, words: list[str]):
        self.size = np.array([len(w) for w in words])
        width = int(self.size.max()) + 3
        flat = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.letters = np.zeros((len(words), width), np.uint32)
        self.letters[np.arange(width) < self.size[:, None]] = flat
        differ = self.letters[1:] != self.letters[:-1]
        shared = np.where(groups[1:] != groups[:-1], -1, differ.argmax(axis=1))
        self.shared = np.concatenate([[-1], shared])
        self.depth = width - 2

    def starts(self, depth: int) -> np.ndarray:
        """The first word of every range with a common prefix of `depth` letters."""
        return np.flatnonzero(self.shared < depth)


def one_edit_apart(groups: np.ndarray, words: list[str], known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(a, b, common prefix) for places a, b in the list whose words are one edit apart.

    The list is sorted by group and word, without repeats. Only words of one
    group are compared, and only pairs with at least `known[a]` letters in
    common at the start are found.

    For every word, the list is scanned with the edit matrix of that word: a
    row for each further letter, of which the three cells around the diagonal
    can matter. A range of words with a common prefix shares the rows of that
    prefix, so they are computed once for the range, and a range is left as soon as no cell
    of its row is below two. All words of the list are asked at the same time.
    """
    table = SortedList(groups, words)
    letters, size = table.letters, table.size
    found = []
    ask = place = same = np.empty(0, np.int64)
    row = np.empty((3, 0), np.int8)
    starts = table.starts(0)
    for depth in range(table.depth):
        new = np.flatnonzero(known == depth)
        if not len(ask) and not len(new) and depth > known.max():
            break
        # Words enter where their known prefix ends: there the row is 1, 0, 1.
        ask = np.concatenate([ask, new])
        place = np.concatenate([place, starts[np.searchsorted(starts, new, "right") - 1]])
        same = np.concatenate([same, np.full(len(new), depth)])
        row = np.concatenate([row, np.tile(np.array([[1], [0], [1]], np.int8), len(new))], axis=1)
        # Every range falls into the ranges of its next letters.
        below = table.starts(depth + 1)
        first = np.searchsorted(below, place)
        after = np.append(starts, len(words))[np.searchsorted(starts, place) + 1]
        many = np.searchsorted(below, after) - first
        up = np.repeat(np.arange(len(ask)), many)
        place = below[np.arange(len(up)) - np.repeat(np.cumsum(many) - many, many) + first[up]]
        ask, same, row, starts = ask[up], same[up], row[:, up], below
        letter = letters[place, depth]
        # A word that ends here is compared with the whole asking word.
        gap = size[ask] - depth
        ends = np.flatnonzero((letter == 0) & (np.abs(gap) <= 1))
        near = ends[row[gap[ends] + 1, ends] == 1]
        found.append(np.array([ask[near], place[near], same[near]]))
        before = letters[ask, depth - 1] if depth else np.zeros(len(ask), np.uint32)
        left = np.minimum(row[0] + (before != letter), row[1] + 1)
        middle = np.minimum(np.minimum(row[1] + (letters[ask, depth] != letter), row[2] + 1), left + 1)
        right = np.minimum(row[2] + (letters[ask, depth + 1] != letter), middle + 1)
        same = same + ((same == depth) & (letters[ask, depth] == letter))
        row = np.minimum(np.array([left, middle, right]), 2).astype(np.int8)
        live = (letter != 0) & (row.min(axis=0) < 2)
        ask, place, same, row = ask[live], place[live], same[live], row[:, live]
    return tuple(np.concatenate(found, axis=1)) if found else (ask, ask, ask)


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of distinct words (word, n) that are one edit apart, in both directions.

    Let m be the length of the longer word of a pair and i the number of
    letters that both have in common at the start. Cut 0..m into stretches;
    the pair agrees in everything before and after the stretch that holds i.
    So every word goes to one group for each stretch, as the longer word or
    as the shorter one, and each pair is found in exactly one group. A group is
    the spellings of a few letters, however common the rest of the word is.
    """
    ship_packages(words.sparkSession)
    m, lo, hi = F.col("m"), F.col("lo"), F.col("hi")
    parts = F.least(F.ceil(m / STRETCH), F.lit(MOST_STRETCHES)).cast("int")
    cut = lambda i: F.floor(m * i / F.col("parts")).cast("int")
    size = F.length("word")
    rows = words.select("word", "n", F.explode(F.array(size, size + 1)).alias("m")).withColumn("parts", parts)
    rows = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = rows.withColumns({"lo": cut(F.col("part")), "hi": cut(F.col("part") + 1)})
    shared = F.xxhash64(m, lo, F.substring("word", F.lit(1), lo), F.substring("word", size - (m - hi) + 1, m - hi))
    rows = rows.select("m", "lo", "hi", shared.alias("shared"), "word", "n")
    dealt = rows.repartition("shared").sortWithinPartitions("m", "shared", "word")
    return dealt.mapInArrow(_compare, "word string, near string, near_n long")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs among rows that come sorted by group; whole groups are taken together."""
    for part in _whole_groups(batches):
        m, lo, hi, groups = (part[c].to_numpy() for c in ("m", "lo", "hi", "shared"))
        words = part["word"].to_pylist()
        a, b, same = one_edit_apart(groups, words, lo)
        size = np.array([len(w) for w in words])
        right = (same >= lo[a]) & (same < hi[a]) & (np.maximum(size[a], size[b]) == m[a])
        a, b = pa.array(a[right]), pa.array(b[right])
        column = part["word"].combine_chunks()
        yield pa.record_batch([column.take(a), column.take(b), part["n"].combine_chunks().take(b)], names=["word", "near", "near_n"])


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows in runs of about LETTERS_AT_ONCE letters that end where a group ends."""
    waiting, letters = [], 0
    for batch in batches:
        waiting.append(batch)
        letters += int(batch["m"].to_numpy().sum())
        if letters >= LETTERS_AT_ONCE:
            rows = pa.Table.from_batches(waiting)
            group = rows["shared"].to_numpy()
            end = int(np.flatnonzero(group != group[-1]).max(initial=-1)) + 1
            if end:
                yield rows.slice(0, end)
            rest = rows.slice(end)
            waiting, letters = rest.to_batches(), int(rest["m"].to_numpy().sum())
    if waiting:
        yield pa.Table.from_batches(waiting)


# ---- Forms and roots ----

def group_spellings(docs: DataFrame, *, least_letters: int = 5, least_count: int = 3, times: float = 2.0,
                    text_col: str = "text") -> DataFrame:
    """One row per frequent word of all texts, with the more common spelling that it probably stands for.

    Words are runs of Latin letters with A to Z lower-cased, of at least
    `least_letters` letters and `least_count` occurrences (`n`). Two words are
    near if they differ by one inserted, deleted or replaced letter; `n_near`
    counts a word's near words. `form` is the near word with most occurrences
    (ties: the first in code-point order) if it has at least `times` as many
    as the word itself, else null; `form_n` is its count. `root` follows the
    forms to the last one; a word without a form is its own root. Null and
    empty texts have no words; other columns are ignored.
    """
    counts = count_words(docs, text_col=text_col)
    words = stored(counts.where((F.length("word") >= least_letters) & (F.col("n") >= least_count)), "words")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    enough = -F.col("best.order") >= F.col("n") * times
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, F.col("best.near")).alias("form"), F.when(enough, -F.col("best.order")).alias("form_n"))
    found = stored(found, "forms")
    roots = _roots(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    joined = found.join(roots, "word", "left")
    return joined.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(links: DataFrame) -> DataFrame:
    """(word, root) at the end of every chain of links (word, root).

    Each pass doubles the steps that a link spans. Counts grow along a chain by
    a fixed factor, so chains are short and end.
    """
    links = stored(links, "links")
    while True:
        after = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(links.join(after, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "links")
        links = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return links

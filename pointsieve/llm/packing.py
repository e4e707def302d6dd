"""Packing of tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructType

from pointsieve.llm.stored import stored
from pointsieve.llm.words import slices
from pointsieve.session import ship_packages

#: Pieces that one task packs together. More of them waste less and take longer each.
PIECES_AT_ONCE = 20_000
#: How byte-level tokenizers split texts before they merge bytes.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Capacity(NamedTuple):
    """What one sequence can hold.

    `attention` limits the sum of squared piece lengths, the work of attention
    that stays inside documents. None sets no limit.
    """

    tokens: int
    documents: int | None = None
    attention: int | None = None


# ---- Tokenizing ----

@lru_cache(maxsize=1)
def encoder(content: str):
    """A function from texts to their token ids, as the `tokenizers` library gives them without added special tokens.

    Byte-level tokenizers whose merges stand in the order of their ids run in
    `tiktoken`, which gives the same ids several times faster.
    """
    told = json.loads(content)
    model, split = told["model"], told.get("pre_tokenizer") or {}
    ids, merges = model["vocab"], [m if isinstance(m, list) else m.split(" ") for m in model.get("merges", [])]
    ordered = all(ids.get(a + b) == 256 + i for i, (a, b) in enumerate(merges))
    special = told.get("added_tokens", [])
    plain = not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in special)
    if (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"] and ordered and plain
            and merges and not told.get("normalizer") and not model.get("ignore_merges") and not model.get("dropout")):
        from tiktoken import Encoding

        named = {t["content"]: t["id"] for t in special}
        byte_of = _byte_of()
        ranks = {bytes(byte_of[c] for c in token): i for token, i in ids.items() if token not in named}
        fast = Encoding("byte level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=named)
        return lambda texts: [fast.encode_to_numpy(text, allowed_special="all") for text in texts]
    from tokenizers import Tokenizer

    slow = Tokenizer.from_str(content)
    slow.no_truncation()
    slow.no_padding()
    return lambda texts: [np.array(x.ids, np.uint32) for x in slow.encode_batch_fast(texts, add_special_tokens=False)]


def _byte_of() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones for themselves, the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def cut_into_pieces(docs: DataFrame, tokenizer: str, length: int, *, end: int = 0, text_col: str = "text") -> DataFrame:
    """Tokenize every text and cut only those longer than `length`.

    `tokenizer` is a `.json` file of the tokenizers library. A document is its
    token ids and then the id `end`; a null text counts as empty. All pieces of
    a long document have `length` tokens but the first, which may be shorter.
    Returns one row per piece: the columns of `docs` without the text, then
    `piece` (from 0), `start` (tokens of the document before it), `length` and
    `ids` (unsigned 32-bit integers, little end first). These four replace
    columns of the same names; repeated rows are documents of their own.
    """
    ship_packages(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    others = [c for c in docs.columns if c not in (text_col, "piece", "start", "length", "ids")]
    schema = StructType([docs.schema[c] for c in others])
    schema = schema.add("piece", IntegerType()).add("start", LongType()).add("length", LongType()).add("ids", BinaryType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(model.value)
        for batch in batches:
            for at, texts in slices(batch.column(len(others))):
                ids = [np.append(x, end).astype("<u4") for x in encode(texts.to_pylist())]
                sizes = np.array([len(x) for x in ids])
                pieces = -(-sizes // length)
                doc = np.repeat(np.arange(len(ids)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                stop = sizes[doc] - (pieces[doc] - 1 - piece) * length
                start = np.maximum(stop - length, 0)
                parts = [ids[d][a:b].tobytes() for d, a, b in zip(doc.tolist(), start.tolist(), stop.tolist())]
                kept = [batch.column(i).take(pa.array(at + doc)) for i in range(len(others))]
                yield pa.record_batch([*kept, pa.array(piece, pa.int32()), pa.array(start), pa.array(stop - start), pa.array(parts, pa.binary())],
                                      names=schema.names)

    return docs.select(*[F.col(f"`{c}`") for c in others], F.col(text_col).alias("text")).mapInArrow(run, schema)


# ---- Packing ----

class Bins:
    """Sequences under construction, with what is left of every capacity.

    An item goes to the open bin where the weighted norm of the capacities
    left after it is least, among those that can hold it in every respect.
    """

    def __init__(self, capacity: Capacity, items: int):
        whole = np.array([capacity.tokens, capacity.documents or np.inf, capacity.attention or np.inf], float)
        self.limited = np.isfinite(whole)
        self.whole, self.weights = whole[self.limited], 1 / whole[self.limited]
        self.left = np.empty((len(self.whole), items))
        self.number = np.empty(items, np.int64)
        self.used = self.open = 0

    def needs(self, length: int) -> np.ndarray:
        """What a piece takes of each capacity."""
        return np.array([length, 1, float(length) ** 2])[self.limited]

    def place(self, length: int, least: np.ndarray) -> tuple[int, int]:
        """(sequence, offset) for a piece; bins that cannot hold `least`, the smallest need, are closed."""
        need = self.needs(length)
        rest = self.left[:, : self.open] - need[:, None]
        fits = np.flatnonzero((rest >= 0).all(axis=0))
        if len(fits):
            at = fits[np.argmin(np.square(rest[:, fits] * self.weights[:, None]).sum(axis=0))]
        else:
            at, self.open = self.open, self.open + 1
            self.left[:, at], self.number[at] = self.whole, self.used
            self.used += 1
        found = int(self.number[at]), int(self.whole[0] - self.left[0, at])
        self.left[:, at] -= need
        if (self.left[:, at] < least).any():
            self.open -= 1
            self.left[:, at], self.number[at] = self.left[:, self.open], self.number[self.open]
        return found


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece, longest pieces first."""
    bins, order = Bins(capacity, len(lengths)), np.argsort(-lengths, kind="stable")
    least = bins.needs(int(lengths.min(initial=capacity.tokens)))
    found = np.empty((len(lengths), 2), np.int64)
    for i in order.tolist():
        found[i] = bins.place(int(lengths[i]), least)
    return found[:, 0], found[:, 1]


def pack_sequences(pieces: DataFrame, capacity: Capacity, *, length_col: str = "length") -> DataFrame:
    """Add `sequence_id` and `offset` to every piece, so that few sequences hold them all.

    The pieces of a sequence follow each other without gaps from offset 0.
    Pieces are dealt evenly over tasks, about 20,000 to each, whatever their
    ids or texts. Each task packs its own, the longest first, by best fit over
    the residual tokens, documents and attention work; a task leaves about one
    sequence partly filled. Other columns are kept; the two new ones replace
    any of their names. An empty table stays empty. A piece that exceeds a
    capacity by itself, or has no length or none above 0, raises.
    """
    spark = pieces.sparkSession
    ship_packages(spark)
    slim = stored(pieces.drop("sequence_id", "offset"), "pieces")
    size = F.col(f"`{length_col}`")
    most = min(capacity.tokens, int((capacity.attention or capacity.tokens**2) ** 0.5))
    rows, wrong = slim.agg(F.count("*"), F.count_if(size.isNull() | (size < 1) | (size > most))).first()
    if wrong:
        raise ValueError(f"{wrong} pieces have no length from 1 to {most}")
    shares = max(1, round(rows / PIECES_AT_ONCE))
    schema = StructType([*slim.schema.fields]).add("sequence_id", LongType()).add("offset", LongType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        received = list(batches)
        if not received:
            return
        dealt = pa.Table.from_batches(received)
        sequence, offset = best_fit(dealt[length_col].to_numpy(), capacity)
        sequence += TaskContext.get().partitionId() << 32
        full = dealt.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
        yield from full.to_batches(max_chunksize=10_000)

    return slim.repartition(shares).mapInArrow(run, schema)

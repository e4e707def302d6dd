"""Near-duplicate texts by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointsieve.llm.components import connected_components
from pointsieve.llm.stored import stored
from pointsieve.session import ship_packages

BITS = 64
#: Hashes whose bits are counted at a time.
HASHES_AT_ONCE = 1 << 16
#: Fingerprints under one key that are still compared in pairs.
PAIRED = 128


def fingerprint(text: str | None, words: int = 3) -> bytes:
    """The 8 bytes of a text's fingerprint.

    A-Z are lower-cased and words split at ASCII white space. Each run of
    `words` words (repeats included; a shorter text is one run) is hashed by
    XXH64 with seed 42, and a bit is set if it is set in over half the hashes.
    A text without words has the fingerprint zero.
    """
    from xxhash import xxh64_digest

    parts = (text or "").encode().lower().split()
    if not parts:
        return bytes(8)
    runs = zip(*(parts[i:] for i in range(words))) if len(parts) >= words else [parts]
    hashes = np.frombuffer(b"".join([xxh64_digest(b" ".join(run), 42) for run in runs]), np.uint8).reshape(-1, 8)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        ones += np.unpackbits(hashes[at : at + HASHES_AT_ONCE], axis=1).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * ones > len(hashes)).tobytes()


def fingerprints(docs: DataFrame, *, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, print) per row, with the fingerprint as a signed 64-bit number."""
    ship_packages(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = b"".join(fingerprint(text.as_py(), words) for text in batch["text"])
            prints = np.frombuffer(made, ">i8").astype(np.int64)
            yield pa.record_batch([batch["id"], pa.array(prints, pa.int64())], names=["id", "print"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {kind}, print long")


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def ball(value: Column, distance: int) -> Column:
    """The keys of a fingerprint: two that differ in at most `distance` bits share one.

    An even distance is met in the middle: both sides flip every choice of up
    to half as many bits. For an odd one, each third of the bits is blanked in
    turn: one of the thirds holds a differing bit, so that an even distance or
    less remains among the others.
    """
    thirds = [range(0, 21), range(21, 42), range(42, 64)] if distance % 2 else [range(0)]
    keys = []
    for blank in thirds:
        keep = F.lit(_signed(((1 << BITS) - 1) ^ sum(1 << b for b in blank)))
        free = [b for b in range(BITS) if b not in blank]
        for n in range(distance // 2 + 1):
            keys += [value.bitwiseXOR(F.lit(_signed(sum(1 << b for b in bits)))).bitwiseAND(keep)
                     for bits in combinations(free, n)]
    return F.array(*keys)


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column `print`) within `distance` bits of each other.

    Every link is a true one. Where up to PAIRED fingerprints share a key, they
    are compared in pairs. Pairs would grow with the square of larger groups,
    so the fingerprints in those are linked by `star_links` instead.
    """
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = prints.select("print").distinct().repartition(tasks)  # few bytes now, but each row becomes many
    keyed = spread.select("print", F.explode(ball(F.col("print"), distance)).alias("key"))
    shared = stored(keyed.withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("n > 1"), "shared-keys")
    groups = shared.where(F.col("n") <= PAIRED).groupBy("key").agg(F.collect_list("print").alias("all"))
    near = lambda b: (F.col("a") < b) & (F.bit_count(F.col("a").bitwiseXOR(b)) <= distance)
    pairs = groups.select("all", F.explode("all").alias("a")).select("a", F.explode(F.filter("all", near)).alias("b"))
    crowded = shared.where(F.col("n") > PAIRED).select("print").distinct()
    return pairs.union(star_links(crowded, distance)).distinct()


def variants(prints: DataFrame, flips: int) -> DataFrame:
    """(print, key) for every key that differs from a fingerprint in at most `flips` bits."""
    rows = prints.select("print", F.col("print").alias("key"), F.lit(0).alias("bit"))
    for _ in range(flips):  # the next higher bit to flip, or none: BITS
        rows = rows.select("print", "key", F.explode(F.sequence("bit", F.lit(BITS))).alias("bit"))
        flipped = F.col("key").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit")))
        rows = rows.select("print", F.when(F.col("bit") < BITS, flipped).otherwise(F.col("key")).alias("key"),
                           F.least(F.col("bit") + 1, F.lit(BITS)).alias("bit"))
    return rows.select("print", "key")


def star_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect fingerprints as their pairs would, in number linear to the fingerprints.

    On the way between two fingerprints within `distance` bits lies a key that
    one reaches by half the flips and the other by the rest. The smallest
    fingerprint near a key is thus within `distance` bits of all that reach it,
    and one link from it to each of them joins them all.
    """
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prints = stored(prints.repartition(tasks), "crowded")
    hubs = variants(prints, distance // 2).groupBy("key").agg(F.min("print").alias("a"))
    return variants(prints, distance - distance // 2).join(hubs.hint("merge"), "key").where("a != print").select("a", F.col("print").alias("b")).distinct()


def near_duplicates(docs: DataFrame, *, words: int = 3, distance: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: its id, `fingerprint` (16 hex digits) and `component_id`.

    Documents whose fingerprints differ in at most `distance` bits are linked;
    `component_id` is the smallest id that links lead to, its own included.
    Copies meet as one fingerprint before any pair is looked for. Null and
    blank texts have the fingerprint zero and are linked like any other. Rows
    with a null id are kept and get the smallest known id of their component,
    null if it has none. Other columns are ignored.

    The tables joined here grow with the documents, so they are merged by tasks
    and never broadcast, which would gather them on the Spark driver.
    """
    prints = stored(fingerprints(docs, words=words, id_col=id_col, text_col=text_col), "fingerprints")
    least = prints.groupBy("print").agg(F.min("id").alias("least"))
    linked = connected_components(near_links(prints, distance))
    member = least.join(linked.hint("merge"), least["print"] == linked["node"], "left").select(
        "print", "least", F.coalesce("component", "print").alias("component"))
    smallest = member.groupBy("component").agg(F.min("least").alias("component_id"))
    named = member.join(smallest.hint("merge"), "component").select("print", "component_id")
    text = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return prints.join(named.hint("merge"), "print").select(F.col("id").alias(id_col), text.alias("fingerprint"), "component_id")

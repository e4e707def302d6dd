"""Exact search for the vectors with the largest inner products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointsieve.llm.stored import stored
from pointsieve.session import run_dir, ship_packages

#: Queries that are broadcast together.
QUERIES_AT_ONCE = 4096
#: The longest vectors: they give the first thresholds and the rotation.
LEADERS = 4096
#: Vectors tried together in a task.
ROWS_AT_ONCE = 1024
MATCHES = "query_id long, vec_id long, score long"


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    """Lists of numbers as rows of a float64 matrix; shorter lists end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), dims))
    out[np.arange(dims) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact while they fit 64 bits."""
    if a.size and b.size and np.linalg.norm(a, axis=1).max() * np.linalg.norm(b, axis=1).max() >= 2**52:
        return a.astype(np.int64) @ b.astype(np.int64).T
    return (a @ b.T).astype(np.int64)


class TopK:
    """The k best matches of each query so far; ties go to the smaller vector id."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int, rotation: np.ndarray):
        self.ids, self.queries, self.k = query_ids, queries, k
        self.rotation, self.lead = rotation, max(1, rotation.shape[1] // 4)
        self.turned = queries @ rotation
        self.norms = np.linalg.norm(queries, axis=1)
        self.rests = np.linalg.norm(self.turned[:, self.lead :], axis=1)
        self.floor = np.full(len(queries), -np.inf)
        self.found = np.empty((3, 0), np.int64)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Try vectors. Those that are too short for every query are left after a look at their length."""
        norms = np.linalg.norm(vectors, axis=1)
        slack = 1e-6 * (1 + self.norms * norms.max(initial=0))
        live = np.flatnonzero(self.norms * norms.max(initial=0) + slack >= self.floor)
        if not len(live):
            return
        turned = vectors @ self.rotation
        rests = np.linalg.norm(turned[:, self.lead :], axis=1)
        most = self.turned[live, : self.lead] @ turned[:, : self.lead].T + np.outer(self.rests[live], rests)
        hopeful = most + slack[live, None] >= self.floor[live, None]
        rows, columns = live[hopeful.any(axis=1)], np.flatnonzero(hopeful.any(axis=0))
        scores = exact_products(self.queries[rows], vectors[columns])
        q, v = np.nonzero((scores >= self.floor[rows, None]) & (self.ids[rows, None] != ids[columns]))
        self.keep(np.array([rows[q], ids[columns[v]], scores[q, v]]))

    def keep(self, more: np.ndarray) -> None:
        """Merge (query number, vector id, score) columns and raise the thresholds."""
        q, v, s = found = np.concatenate([self.found, more], axis=1)
        found = found[:, np.lexsort((v, -s, q))]
        starts = np.searchsorted(found[0], np.arange(len(self.ids) + 1))
        rank = np.arange(found.shape[1]) - starts[found[0]]
        full = np.flatnonzero(np.diff(starts) >= self.k)
        self.floor[full] = np.maximum(self.floor[full], found[2, starts[full] + self.k - 1])
        self.found = found[:, rank < self.k]


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, *, scale: float = 1024.0,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k rows with the largest inner product for each query row, itself left out.

    Components become floor(scale * x), so that scores are whole numbers and
    exact. Returns `query_id`, `rank` (from 1), `vec_id` and `score`; ties go
    to the smaller id, and fewer rows come back where there are fewer vectors.
    Vectors that are null or hold null or non-finite components, and rows with
    a null id, take no part; a shorter vector counts as ending in zeros.
    Rows that share an id are separate candidates, and queries that share one get their common best.

    All vectors are sorted by descending length, and the longest give the first
    thresholds. Every task compares its vectors with one block of queries at a
    time, passing over those that their length alone rules out, in whatever order Spark
    reads the files. For the others, sums over the leading axes of a rotation, with a
    Cauchy-Schwarz bound on the remaining axes, leave few vectors to score.
    """
    spark = vectors.sparkSession
    ship_packages(spark)
    value = F.col(vector_col)
    whole = F.transform(value, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double"))
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & value.isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), whole.alias("vector"), is_query.alias("asks"))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows = rows.withColumn("length", length)
    rows = stored(rows.repartitionByRange(F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id"), "vectors")
    size = rows.agg(F.max(F.size("vector")), F.count_if("asks")).first()
    dims, asked = max(size[0] or 1, 1), size[1]
    out = run_dir(spark, "matches")
    leaders = rows.orderBy(F.desc("length"), "id").limit(LEADERS).select("id", "vector").toArrow()
    lead_ids, lead = leaders["id"].to_numpy(), matrix(leaders["vector"], dims)
    rotation = np.linalg.svd(lead.T @ lead)[0]
    blocks = -(-asked // QUERIES_AT_ONCE)
    spark.createDataFrame([], MATCHES).write.parquet(out)
    for block in range(blocks):
        part = F.pmod(F.xxhash64("id"), F.lit(blocks)) == block
        queries = rows.where(F.col("asks") & part).select("id", "vector").toArrow()
        best = TopK(queries["id"].to_numpy(), matrix(queries["vector"], dims), k, rotation)
        for at in range(0, len(lead_ids), ROWS_AT_ONCE):
            best.add(lead_ids[at : at + ROWS_AT_ONCE], lead[at : at + ROWS_AT_ONCE])
        best.found = best.found[:, :0]
        _search(rows, best, dims).write.mode("append").parquet(out)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = spark.read.schema(MATCHES).parquet(out).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")


def _search(rows: DataFrame, best: TopK, dims: int) -> DataFrame:
    """The best matches that each task finds in its range of lengths."""
    start = rows.sparkSession.sparkContext.broadcast(best)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import copy

        mine = copy.copy(start.value)
        mine.floor = mine.floor.copy()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                mine.add(part["id"].to_numpy(), matrix(part["vector"], dims))
        q, v, s = mine.found
        yield pa.record_batch([pa.array(mine.ids[q]), pa.array(v), pa.array(s)], names=["query_id", "vec_id", "score"])

    return rows.select("id", "vector").mapInArrow(run, MATCHES)

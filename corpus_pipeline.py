"""From raw documents to a training mixture: each stage works on what the one before it kept.

A stage takes (spark, docs, sf_dir) and returns a DataFrame; all but the last
return the columns of `documents`. Further columns of `docs`, whatever their
names, pass through unchanged; only the mixture's own columns replace any of their names. `run` writes the result of every stage to
the cluster's shared folder, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsieve.llm import decontamination, jobs, mixing, personal_data, quality, simhash
from pointsieve.llm.stored import stored
from pointsieve.session import table


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. It learns from all labels of `docs`."""
    model = quality.learn_quality(docs, table(spark, sf_dir, "labels"))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    return quality.score_quality(rows, model).where(F.col("score") >= jobs.LEAST_QUALITY).select("doc.*")


def numbered(docs: DataFrame) -> DataFrame:
    """(row, doc): every row of `docs` with a number of its own, for ids may be missing or repeated.

    The rows are stored, so that their numbers stay the same each time they are read.
    """
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "numbered")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of rows linked by near-equal fingerprints, keep one: that with the smallest id, without an id only if none has one."""
    rows = numbered(docs)
    order = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "row")
    grouped = simhash.near_duplicates(rows.select(order.alias("place"), "doc.text"), words=3, distance=3, id_col="place")
    copies = grouped.where("place.row != component_id.row").select("place.row")
    return rows.join(stored(copies, "copies"), "row", "left_anti").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row that holds a benchmark item."""
    rows = numbered(docs)
    leaks = decontamination.contained_items(rows.select("row", "doc.text"), table(spark, sf_dir, "benchmark"), id_col="row")
    return rows.join(stored(leaks.select("row").distinct(), "leaks"), "row", "left_anti").select("doc.*")


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; `n_chars` follows the new text."""
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents to train on, once for each reading, with their place in the training order."""
    return mixing.mix_sources(docs, repeats=jobs.MOST_REPEATS)


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_private_data),
    ("mixture", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs

"""The corpus jobs with their production parameters, over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsieve.llm import (decontamination, language, lexical_search, mixing, packing, personal_data, quality, simhash, spelling,
                            substring_dedup, token_counts, url_filter, vector_search)
from pointsieve.llm.url_filter import Rule
from pointsieve.session import table

URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]
#: Tokens that fit one training sequence.
CONTEXT_TOKENS = 1024


def filter_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every page's address by the allow and block list."""
    return url_filter.judge_urls(table(spark, sf_dir, "pages"), URL_RULES)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of twenty or more words that stand earlier in the corpus."""
    kept = substring_dedup.drop_repeated_passages(table(spark, sf_dir, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose fingerprints over three-word runs differ in at most three bits."""
    return simhash.near_duplicates(table(spark, sf_dir, "documents"), words=3, distance=3)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count every document's tokens and mark those longer than one training sequence."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts.count_tokens(table(spark, sf_dir, "documents"), vocabulary)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten largest inner products for every hundredth embedding, against all others."""
    return vector_search.top_inner_products(table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0, 10)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold at least four fifths of a benchmark item's five-word runs."""
    return decontamination.contained_items(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count and locate the personal data in every document."""
    found = personal_data.find_personal_data(table(spark, sf_dir, "documents"))
    kinds = personal_data.KINDS
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] < len(kinds))
    return found.select("doc_id", *(of(i).alias(f"n_{k.name}") for i, k in enumerate(kinds)),
                        F.sha2(personal_data.span_text(base), 256).alias("base_sha256"),
                        personal_data.span_text(F.col("spans")).alias("spans"))


def _fold(folds: int) -> Column:
    """A document's fold, from the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Name every document's language; one quarter of the documents is held out from learning."""
    docs, held_out = table(spark, sf_dir, "documents"), _fold(4) == 2
    profiles = language.learn_profiles(docs.where(~held_out))
    return language.identify_languages(docs, profiles, held_out=held_out)


#: Documents below this probability of being good are rejected.
LEAST_QUALITY = 0.3


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality; labels of one fifth of the documents are held out from learning."""
    docs, held_out = table(spark, sf_dir, "documents"), _fold(5) == 0
    model = quality.learn_quality(docs, table(spark, sf_dir, "labels").where(~held_out))
    scored = quality.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


#: No source is read more often than this.
MOST_REPEATS = 1.25


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents to train on, with sources as even as the repetition limit allows."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("n_words"))
    mixed = mixing.mix_sources(docs, repeats=MOST_REPEATS, tokens=F.col("n_words"))
    return mixed.select("doc_id", "source", "mix_place", "mix_epoch", "mix_tokens")


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fifty documents that share most with each test item, by their words."""
    return lexical_search.rank_documents(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"), k=50)


#: Sequences of 2,048 tokens. Their other capacities are as large as such a sequence can ever need.
SEQUENCE = packing.Capacity(tokens=2048, documents=2048, attention=2048**2)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's pieces with their places in training sequences, and a checksum of their tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    pieces = packing.cut_into_pieces(docs, vocabulary, SEQUENCE.tokens)
    slim = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack_sequences(slim, SEQUENCE)


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Words of five or more letters that occur three times or more, with the spelling at least twice as common that they stand for."""
    return spelling.group_spellings(docs, least_letters=5, least_count=3, times=2)

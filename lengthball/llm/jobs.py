"""The operators applied to the tables of a folder; each job takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lengthball.llm import bpe, counts, language, lines, mixing, neardup, quality, repeats, topk, whitening
from lengthball.sources.readers import read_table

#: File in the tokenizer folder with the ranks for texts in many languages.
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
#: File in the same folder with the tokenizer of words in lower case.
WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The file ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def rank_file(folder: str | None = None) -> str:
    """The multilingual rank file in ``folder``."""
    return tokenizer_file(MULTILINGUAL_RANKS, folder)


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document after cross-site boilerplate lines are removed, with the number of lines removed."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return lines.remove_boilerplate(docs)


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's sampling probability under tempered source, language and topic weights, and its draw."""
    return mixing.mix(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size, and a digest of what is left without passages that occur elsewhere."""
    return repeats.digests(repeats.remove_repeats(read_table(spark, folder, "documents")))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count, with digests of its token ids and of the bytes they decode to."""
    return bpe.round_trip_digests(read_table(spark, folder, "documents"), rank_file())


def quality_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality measures and whether it is kept."""
    return quality.judge(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near-duplicates by shingles of four words."""
    return neardup.near_duplicates(read_table(spark, folder, "documents"), words=4)


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language."""
    return language.identify(read_table(spark, folder, "documents"))


def top_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner products for every hundredth vector against all others."""
    vectors = topk.quantise(read_table(spark, folder, "embeddings"))
    found = topk.search(vectors.where(F.col("id") % 100 == 0), vectors)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("vec_id"), "score")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's bytes and word-tokenizer tokens, and whether it is over the limit of a context."""
    return counts.token_counts(read_table(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on the four leading components of all different ones, scaled to unit variance."""
    found = whitening.whitened_table(read_table(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))

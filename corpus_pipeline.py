"""From crawled documents to token ids in five stages.

``STAGES`` lists them in order.  Each takes the documents that its predecessor
kept and returns those that it keeps, with the same columns; the last returns
token ids.  ``run`` writes every stage's result as Parquet in the shared folder
that ``spark.checkpoint.dir`` names and reads it again, so a stage never repeats
the work before it and a lost executor costs only the tasks it had.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lengthball.llm import bpe, language, lines, mixing, neardup
from lengthball.llm.jobs import rank_file
from lengthball.sources.readers import read_table
from lengthball.sources.tables import materialize

#: Texts less like every known language than this are not prose in any of them.
MIN_LANGUAGE_SCORE = 0.1
#: Texts with fewer letters are too short to be like a language, so their score says nothing against them.
MIN_LETTERS = 30
#: The corpus is mixed gently: nine tenths of the natural imbalance stays.
MIX_TEMPERATURE = 0.9


def _told_apart(docs: DataFrame) -> DataFrame:
    """``docs`` with a doc_id of its own for each text where several rows share one.

    Columns: ``rest``, a struct of all columns but the text; text, source and
    doc_id; and ``repeated``, whether rows shared the id.
    """
    shared = materialize(docs.groupBy(F.col("doc_id").alias("shared_id")).count().where("count > 1").select("shared_id"), "shared-ids")
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("rest"), "text")
    repeated = F.col("shared_id").isNotNull()
    return (packed.join(shared, F.col("rest.doc_id") == F.col("shared_id"), "left")
            .select("rest", "text", F.col("rest.source").alias("source"), repeated.alias("repeated"),
                    F.when(repeated, F.xxhash64("rest.doc_id", "text")).otherwise(F.col("rest.doc_id")).alias("doc_id")))


def _unpacked(apart: DataFrame, columns: list[str], **made: Column) -> DataFrame:
    """``columns`` as they were given, with the current text and what was ``made`` anew."""
    return apart.select(*[(made.get(c) if c in made else F.col("text") if c == "text" else F.col("rest")[c]).alias(c) for c in columns])


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops texts without a letter or unlike every known language; ``lang`` becomes the language found.

    Short texts only need a letter.  A document without a doc_id gets one made from its source and text.
    """
    docs = docs.withColumn("doc_id", F.coalesce("doc_id", F.xxhash64("source", "text")))
    found = language.label(docs, language.learn(docs)).where(F.col("lang_pred") != language.UNDETERMINED)
    letters = F.length(F.regexp_replace("row.text", r"\P{L}+", ""))
    return (found.where((F.col("score") >= MIN_LANGUAGE_SCORE) | (letters < MIN_LETTERS))
            .select(*[F.col("lang_pred").alias(c) if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns]))


def cut_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts lines that many sites repeat; a document that was nothing else goes."""
    cut = lines.remove_boilerplate(_told_apart(docs)).where((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S"))
    return _unpacked(cut, docs.columns, n_chars=F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates.

    Of rows with the same doc_id and text one stays; different texts under one
    doc_id are different documents.
    """
    apart = _told_apart(docs)
    kept = neardup.near_duplicates(apart).where("kept").select(F.col("doc_id").alias("kept_id"))
    left = apart.join(kept, F.col("doc_id") == F.col("kept_id"), "left_semi")
    return _unpacked(left.where("NOT repeated").unionByName(left.where("repeated").dropDuplicates(["doc_id"])), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Samples documents so that large sources, languages and topics weigh a little less.

    Some documents of large ones go, and some of small ones come twice or more.
    """
    drawn = (mixing.mix(docs, MIX_TEMPERATURE).where("sampled")
             .groupBy(F.col("doc_id").alias("drawn_id")).agg(F.max("copies").alias("copies")))
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return (packed.join(drawn, F.col("row.doc_id") == F.col("drawn_id"))
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with a digest of the bytes that they decode to."""
    return bpe.round_trip(docs, rank_file()).select("doc_id", F.size("ids").alias("n_tokens"), "ids", "decoded_sha256")


STAGES = [
    ("language id", identify_language),
    ("line dedup", cut_boilerplate),
    ("near-duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table in ``folder``; returns the last one's result."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

"""Turn the stored documents into training sequences, stage by stage.

Every stage takes (spark, docs, base_dir) and returns a DataFrame, which is written
as Parquet and read again as the next one's ``docs``.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhook.llm.mixing import mix_sources
from tallyhook.llm.near_duplicates import near_duplicates
from tallyhook.llm.packing import pack_documents
from tallyhook.llm.repeated_passages import remove_repeated_passages
from tallyhook.llm.toxicity import THRESHOLD, toxicity_scores, train
from tallyhook.session import materialize
from tallyhook.sources.tables import read_table


def _whole_rows(docs: DataFrame) -> DataFrame:
    """doc_id, text and, as one column ``row``, all others, so that their names can't clash with an operator's."""
    return docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c != "text")).alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents that the toxicity classifier rejects.

    Every row is judged by its own text, also repeated ones and those without doc_id.
    Null and empty texts stay.
    """
    model = train(docs, read_table(spark, base_dir, "labels"))
    scored = toxicity_scores(_whole_rows(docs), model, keep=("row", "text"))
    judged = (F.col("score") < THRESHOLD) | (F.coalesce("text", F.lit("")) == "")
    return scored.filter(judged).select("row.*", "text").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates.

    Every row counts as a document of its own, so that of repeated rows one stays,
    with or without doc_id.  Texts without words are no duplicates and all stay.
    """
    keyed = materialize(_whole_rows(docs).withColumn("key", F.monotonically_increasing_id()), "keyed-rows")
    others = near_duplicates(keyed.select(F.col("key").alias("doc_id"), "text")).filter("not kept").select(F.col("doc_id").alias("key"))
    return keyed.join(others, "key", "left_anti").select("row.*", "text").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove passages of 200 bytes that other texts, or the same one, have too.

    Every row stays, with what is left of its text; a null text becomes empty.
    """
    cut = remove_repeated_passages(_whole_rows(docs), keep=("row",)).select("row.*", F.col("kept_text").alias("text"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents until sources have their weights.

    A document is known by its doc_id, source and text, so that reruns choose the same
    ones.  Rows that repeat all three are taken equally often.  Texts without words go.
    """
    key = F.xxhash64("doc_id", "source", "text")
    copies = (mix_sources(docs.select(key.alias("doc_id"), "source", "text")).filter("copies > 0")
              .groupBy(F.col("doc_id").alias("key")).agg(F.max("copies").cast("int").alias("copies")))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key")).join(copies, "key")
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 1024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), name)
    return docs

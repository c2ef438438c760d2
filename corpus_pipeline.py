"""From raw documents to a tokenized training mix, in five stages.

Each stage is a function of (spark, docs, folder) and works on all that the one
before has kept. Its result is written as Parquet and read again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from morphspark.llm.bpe import decoder, encode_documents, share_vocabulary
from morphspark.llm.frames import bound_batches, materialise, table
from morphspark.llm.line_cleaning import clean_documents
from morphspark.llm.mixing import mix_documents
from morphspark.llm.near_duplicates import drop_near_duplicates
from morphspark.llm.repeated_passages import drop_repeats


#: Bytes of the shortest passage that is cut when it repeats, about fifty words.
REPEATED_BYTES = 250


def _recounted(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with the text."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop rejected documents, and failing lines from the others."""
    bound_batches(spark)
    return _recounted(clean_documents(docs))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    bound_batches(spark)
    return drop_near_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur more than once in what is left."""
    bound_batches(spark)
    return _recounted(drop_repeats(docs, REPEATED_BYTES))


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat, keep or cut documents so that sources reach their weights."""
    bound_batches(spark)
    return _recounted(mix_documents(docs))


def encode_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each text, and whether they decode to the same text."""
    bound_batches(spark)
    vocabulary = share_vocabulary(spark)
    encoded = encode_documents(docs, vocabulary)
    return encoded.select(
        "doc_id", "lang", "source", "ids", F.size("ids").cast("long").alias("n_tokens"),
        (decoder(vocabulary)(F.col("ids")) == F.coalesce("text", F.lit("")).cast("binary")).alias("exact"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", remove_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("source mix", mix_by_source),
    ("token ids", encode_text),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

"""Turn a table of documents into packed training sequences, stage by stage.

Each stage is written as Parquet below the shared folder and read again as the
next one's documents, so a failed stage can be repeated by itself. Documents may
have further columns of any names; all stages but the last keep them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringside.llm.best_fit import pack_documents
from ringside.llm.columns import free_name
from ringside.llm.grace_dedup import distinct_documents
from ringside.llm.identifiers import redact
from ringside.llm.jaccard_forest import similar_documents
from ringside.llm.toxicity import THRESHOLD, toxicity_scores, train_on_labels
from ringside.llm.word_units import tokenizer_file
from ringside.session import new_version_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier, trained on the table ``labels``, finds toxic."""
    model = train_on_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    score = free_name(docs, "toxicity")
    return toxicity_scores(docs, model, score).where(F.col(score) < THRESHOLD).drop(score)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return distinct_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each class of similar texts; all without an id stay.

    Another text under the id of a near copy stays too.
    """
    copy_id, digest = free_name(docs, "copy_id"), free_name(docs, "copy_digest")
    others = similar_documents(docs).where("doc_id != class_id").select(
        F.col("doc_id").alias(copy_id), F.col("digest").alias(digest)).distinct()
    return docs.join(others, (F.col("doc_id") == F.col(copy_id)) & (F.xxhash64("text") == F.col(digest)), "left_anti")


def redact_identifiers(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind in brackets and count the characters anew."""
    clean = redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give each document its place in training sequences of at most 4,096 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("personal data", redact_identifiers),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir`` and return the last one's rows."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_version_path(spark, f"corpus/{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

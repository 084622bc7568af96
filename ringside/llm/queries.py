"""Training-text jobs over a folder of tables; each reads whole tables and whole texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringside.llm import (
    best_fit,
    filter_audit,
    grace_dedup,
    host_trust,
    identifiers,
    jaccard_forest,
    phrases,
    piece_bpe,
    repeats,
    shard_tree,
    sketches,
    token_files,
    toxicity,
)
from ringside.llm.word_units import tokenizer_file
from ringside.session import new_version_path

# Hosts and starts of paths that are blocked or allowed by hand; the longest that fits a url holds.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def packed_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as packed token ids in id order, then read the files back."""
    path = new_version_path(spark, "token-files")
    token_files.write_token_files(documents(spark, folder), path, tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents out over 40 shards, and show where they go with one more."""
    return shard_tree.shard_documents(documents(spark, folder), 40)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the row that stays for its text."""
    return grace_dedup.duplicate_groups(documents(spark, folder))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of an edited copy of each."""
    return sketches.fingerprint_with_edits(documents(spark, folder))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 4,096 tokens."""
    return best_fit.pack_documents(documents(spark, folder), tokenizer_file("word_bpe_49k.json"))


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into SentencePiece ids and decode them again."""
    return piece_bpe.encode_and_decode(documents(spark, folder), tokenizer_file("piece_bpe_32k.model"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that occur in several documents."""
    return repeats.repeated_passages(documents(spark, folder))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its class of near copies and how many documents it is similar to."""
    return jaccard_forest.similar_documents(documents(spark, folder)).drop("digest")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model trained on the labels that are not held out."""
    docs = documents(spark, folder)
    model = toxicity.train_on_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.toxicity_scores(docs.select("doc_id", "text"), model).select(
        "doc_id", toxicity.held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: fixed forms, and identifiers in the same contexts."""
    return identifiers.identifier_report(documents(spark, folder))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most belong together."""
    return phrases.collocations(documents(spark, folder))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Block or allow every page by its url, and by the links of its host where no rule fits."""
    return host_trust.judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), URL_RULES)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, in every order."""
    return filter_audit.audit_filters(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))

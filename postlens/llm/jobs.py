"""Jobs over whole tables: each takes a session and the folder of the tables, and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import pii, secrets
from postlens.llm.batches import fold
from postlens.llm.bpe import decode_ids, encode_texts
from postlens.llm.centroid_clusters import cluster_vectors
from postlens.llm.decontaminate import contained_items
from postlens.llm.embedding_dedup import embedding_groups
from postlens.llm.html_extract import extract_main_text, fit_weights
from postlens.llm.language import fit_language_model, identify_languages
from postlens.llm.merkle import fold_proof, proof_digest, row_digest, with_proofs
from postlens.llm.packing import pack_documents
from postlens.llm.simhash import simhash_groups
from postlens.llm.spans import count_kind, joined_spans
from postlens.llm.substring_dedup import repeated_runs
from postlens.llm.toxicity import fit_toxicity_index, score_toxicity
from postlens.session import table_path

HELD_OUT_FOLD = 1


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The JSON of a tokenizer; the folder defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def learnable(rows: DataFrame) -> DataFrame:
    """Rows that models may learn from: all but those of the held-out fold."""
    return rows.where(fold("doc_id") != HELD_OUT_FOLD)


def held_out() -> F.Column:
    return F.coalesce(fold("doc_id") == HELD_OUT_FOLD, F.lit(False)).alias("held_out")


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate component of every embedding."""
    groups = embedding_groups(read_table(spark, tables_dir, "embeddings"), min_cosine=0.93)
    return groups.select(F.col("id").alias("vec_id"), "n_links", "component_id",
                         F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents")
    labels = learnable(read_table(spark, tables_dir, "labels")).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    scored = score_toxicity(docs, fit_toxicity_index(docs.select("doc_id", "text").join(labels, "doc_id")))
    return scored.withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out(), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "evidence")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, the spans, and a digest of the base kinds."""
    found = pii.scan_personal_data(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), *(count_kind(k).alias(f"n_{k}") for k in pii.BASE_KINDS),
                        F.sha2(joined_spans(pii.BASE_KINDS), 256).alias("base_sha256"), joined_spans().alias("spans"))


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    groups = simhash_groups(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def leaked_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, the spans, and a digest of the sure kinds."""
    found = secrets.scan_secrets(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), *(count_kind(k).alias(f"n_{k}") for k in secrets.SURE_KINDS),
                        F.sha2(joined_spans(secrets.SURE_KINDS), 256).alias("base_sha256"),
                        joined_spans().alias("spans"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, tables_dir, "pages")
    found = extract_main_text(pages, fit_weights(pages), ["page_id", "url"])
    return found.select("page_id", "url", F.col("main_text").alias("text"),
                        F.length("main_text").cast("bigint").alias("n_chars"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without runs of 50 words that an earlier document has."""
    runs = repeated_runs(read_table(spark, tables_dir, "documents"), window=50)
    return runs.select(F.col("id").alias("doc_id"), "n_words", "n_removed", "kept_sha256", "removed")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify_languages(docs, fit_language_model(learnable(docs)), ["doc_id"])
    return found.select("doc_id", held_out(), "lang_pred", "score", "rejected")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the share contained."""
    return contained_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
                           ).withColumnRenamed("id", "doc_id")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces, each with its place in a sequence of at most 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), read_tokenizer()).withColumnRenamed("id", "doc_id")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text decoded from them."""
    tokenizer = read_tokenizer()
    encoded = encode_texts(read_table(spark, tables_dir, "documents"), tokenizer)
    return decode_ids(encoded, tokenizer).select(
        F.col("id").alias("doc_id"), "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every sound embedding, with its distance and a digest of the centroid."""
    found = cluster_vectors(read_table(spark, tables_dir, "embeddings"), k=16, rounds=3)
    return found.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256).alias("centroid_sha256"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest, roots and proof of every document, and whether a tampered copy would be noticed.

    In a third of the documents the copy under test has its letters A-Z in lower case.
    """
    docs = read_table(spark, tables_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    tampered = F.when(fold("doc_id") == 0, row_digest(*map(F.col, fields), F.translate("text", upper, upper.lower())))
    leaves = docs.select("doc_id", "lang", row_digest(*map(F.col, fields), F.col("text")).alias("leaf"),
                         tampered.alias("tampered"))
    found = with_proofs(leaves, "leaf", "lang", "doc_id").select(
        "row.*", "subroot", "root", "proof",
        fold_proof(F.coalesce("row.tampered", "row.leaf"), F.col("proof")).alias("folded_root"))
    return found.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))

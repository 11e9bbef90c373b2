"""From raw documents to packed training sequences.

Languages are identified, near-duplicates dropped, benchmark leaks removed,
secrets blanked out, and what stays is packed. Each stage takes the documents
that the one before kept and returns documents again; the last returns the
packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import jobs
from postlens.llm.decontaminate import contained_items
from postlens.llm.language import fit_language_model, identify_languages
from postlens.llm.packing import pack_documents
from postlens.llm.secrets import redact_secrets
from postlens.llm.simhash import simhash_groups
from postlens.session import new_run_dir, stored

ROW = "row number"


def _numbered(docs: DataFrame) -> DataFrame:
    """Documents with a number for each row, since ids may be missing or repeated.

    They are stored with their numbers: another read of the input may be cut into other
    partitions, and would number the rows differently.
    """
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter and those unlike every labelled language."""
    model = fit_language_model(jobs.learnable(docs))
    columns = [f"c{i}" for i in range(len(docs.columns))]  # a document may have a column named like a result
    found = identify_languages(docs.toDF(*columns), model, columns, columns[docs.columns.index("text")])
    return found.where(~F.col("rejected")).select(*columns).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each SimHash near-duplicate group."""
    docs = _numbered(docs)
    first = simhash_groups(docs, ROW, shingle_words=3, max_bits=2).where("id = component_id")
    return docs.join(first.select(F.col("id").alias(ROW)), ROW, "left_semi").drop(ROW)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    docs = _numbered(docs)
    leaks = contained_items(docs, jobs.read_table(spark, tables_dir, "benchmark"), ROW)
    return docs.join(leaks.select(F.col("id").alias(ROW)), ROW, "left_anti").drop(ROW)


def blank_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    clean = redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return pack_documents(docs, jobs.read_tokenizer()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", blank_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to the shared folder and read again."""
    folder = new_run_dir(spark, "corpus")
    docs = jobs.read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

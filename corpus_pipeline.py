"""Prepare the documents table for training a language model, in five stages.

``STAGES`` lists (name, function). Each function takes the session, the documents
that the stage before it kept, and the folder of the tables; its result is written as
Parquet and read again as the next one's input. All but the last return the columns
of ``documents``; the last returns the tokens.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/tokens")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.language import keep_known_languages
from shoplens.llm.mixing import mix_sources
from shoplens.llm.secrets import redact_secrets
from shoplens.llm.shingles import one_of_each_class
from shoplens.llm.sources import documents
from shoplens.llm.tokens import encode, read_ranks
from shoplens.session import work_dir


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are text in no known language."""
    return keep_known_languages(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return one_of_each_class(docs)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace live-looking credentials in the texts."""
    hidden = redact_secrets(docs)
    return hidden.withColumn("n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin the documents of each source towards its target weight."""
    mixed = mix_sources(docs, carry=tuple(docs.columns)).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies"))).select("document.*")


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts; ids and token ends are packed as unsigned 32-bit integers."""
    encoded = encode(docs.select("doc_id", "source", "text"), read_ranks())
    return encoded.select("doc_id", "source", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids", "token_ends")


STAGES = [
    ("language identification", known_languages),
    ("near duplicates", near_duplicates),
    ("secret scan", secrets),
    ("source mixing", mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents of ``sf_dir``."""
    docs, folder = documents(spark, sf_dir), work_dir(spark, "corpus-pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs

"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the session, the documents its predecessor kept and the data folder. All but the last
return the documents' own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbank.llm import queries
from tillbank.llm.decontamination import without_benchmark_items
from tillbank.llm.language_id import keep_languages
from tillbank.llm.packing import pack_documents
from tillbank.llm.simhash import without_near_duplicates
from tillbank.llm.tables import materialize
from tillbank.llm.token_ids import tokenizer_text
from tillbank.llm.toxicity import score_toxicity


#: Languages to train on; None keeps every language that the network knows.
LANGUAGES: list[str] | None = None


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in ``LANGUAGES``; those that fit no language and those without a letter go.

    The network learns from the ``lang`` labels of ``documents``. Where there are none, every text with a letter stays.
    """
    return keep_languages(docs, queries.language_network(spark, data_dir), wanted=LANGUAGES)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    return docs.where(score_toxicity(docs["text"], queries.toxicity_model(spark, data_dir))["score"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_benchmark_items(docs, queries.read(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences; one row per piece of a document."""
    return pack_documents(docs, tokenizer_text())


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_documents),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to ``documents``, writing each result to the shared folder before the next reads it."""
    docs = queries.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

"""The text operators with their production settings over the tables of a data folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbank.llm import (
    decontamination,
    disclosure,
    html_text,
    language_id,
    licenses,
    packing,
    periodic_runs,
    quality,
    simhash,
    token_alignment,
    toxicity,
    warc,
)
from tillbank.llm.tables import fold_number
from tillbank.llm.token_ids import tokenizer_text
from tillbank.sources.tables import table_path

#: Folds of the ids' checksum, and the fold that is held out from training.
LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 4, 2
TOXICITY_FOLDS, TOXICITY_HELD_OUT = 5, 0


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives, equal payloads once, and list the records read back."""
    return warc.archive_pages(spark, read(spark, data_dir, "pages"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by repetition and by its distance from its language's usual text."""
    return quality.judge_quality(read(spark, data_dir, "documents"))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_pages(read(spark, data_dir, "pages"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose fingerprints differ in 3 bits at most, directly or through others."""
    return simhash.near_duplicates(read(spark, data_dir, "documents"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into training sequences of 2048 tokens."""
    return packing.pack_documents(read(spark, data_dir, "documents"), tokenizer_text())


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in every document."""
    return licenses.find_licenses(read(spark, data_dir, "documents"))


def language_network(spark: SparkSession, data_dir: str) -> language_id.ByteNetwork | None:
    """The network trained on the folds of ``documents`` that are not held out."""
    known = read(spark, data_dir, "documents").where(fold_number("doc_id", LANGUAGE_FOLDS) != LANGUAGE_HELD_OUT)
    return language_id.fit_language_network(known)


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, and whether the document was held out from training."""
    predicted = language_id.predict_language(F.col("text"), language_network(spark, data_dir)).alias("predicted")
    held_out = F.coalesce(fold_number("doc_id", LANGUAGE_FOLDS) == LANGUAGE_HELD_OUT, F.lit(False)).alias("held_out")
    return read(spark, data_dir, "documents").select("doc_id", held_out, predicted).select("doc_id", "held_out", "predicted.*")


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.SentenceModel | None:
    """The model trained on the folds of ``labels`` that are not held out."""
    labels = read(spark, data_dir, "labels").where(fold_number("doc_id", TOXICITY_FOLDS) != TOXICITY_HELD_OUT)
    return toxicity.fit_toxicity_model(read(spark, data_dir, "documents"), labels)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, with its offending sentences."""
    scored = toxicity.score_toxicity(F.col("text"), toxicity_model(spark, data_dir)).alias("scored")
    held_out = F.coalesce(fold_number("doc_id", TOXICITY_FOLDS) == TOXICITY_HELD_OUT, F.lit(False)).alias("held_out")
    rows = read(spark, data_dir, "documents").select("doc_id", held_out, scored)
    return rows.select("doc_id", "held_out", "scored.score", (F.col("scored.score") >= 0.5).cast("int").alias("predicted"), "scored.sentences")


def find_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that stands in a document."""
    return decontamination.find_benchmark_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, with a digest of the groups."""
    aligned = token_alignment.align_tokens(
        read(spark, data_dir, "documents"),
        tokenizer_text(),
        token_alignment.piece_model(),
        keep_groups=lambda groups: hashlib.sha256(groups.encode()).hexdigest() if groups else "",
    )
    return aligned.withColumnRenamed("groups", "groups_sha256")


def summarize_runs(docs: DataFrame) -> DataFrame:
    """The number of periodic runs of each document, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the one that starts first counts, then the one with the smaller period.
    """
    best = F.array_max(F.transform("runs", lambda run: F.struct(run["length"], -run["start"], -run["period"])))
    lines = F.transform("runs", lambda run: F.format_string("%d,%d,%d\n", run["start"], run["length"], run["period"]))
    found = periodic_runs.find_runs(docs).select("*", best.alias("best"))
    start, length, period = -F.col("best.col2"), F.col("best.length"), -F.col("best.col3")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, counted by kind, with the words that would give it away."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = disclosure.sanitize(read(spark, data_dir, "documents"))
    base = F.sha2(listed(F.filter("spans", lambda span: span["kind"] != "term")), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, disclosure.KINDS[:4]), base, listed(F.col("spans")).alias("spans"), count("term"), "sanitized")

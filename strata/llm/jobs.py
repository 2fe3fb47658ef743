"""One (spark, folder with the tables) -> DataFrame function per job over the documents table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    decontamination,
    language_model,
    mixing,
    personal_data,
    pieces,
    quality,
    repeated_passages,
    simhash,
    toxicity,
)
from strata.llm.tables import read_table

PIECES_FILE = "piece_bpe_32k.model"
TOXIC_FROM = 0.7


def pieces_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE)


def _fold(folds: int) -> Column:
    """A stable fold of each document."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document from its text and its site."""
    return quality.quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=4, max_bits=4)


def leaked_benchmark_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold texts of the benchmark."""
    return decontamination.benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; one fold in five is held out from learning."""
    out = language_model.language_scores(read_table(spark, folder, "documents"), _fold(5) != 1)
    return out.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; the labels of one fold in three are held out from learning."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = toxicity.train(docs, labels.where(_fold(3) != 1))
    out = toxicity.toxicity_scores(docs, model)
    return out.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return personal_data.personal_data_report(read_table(spark, folder, "documents"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether decoding restores its text."""
    return pieces.encode_texts(read_table(spark, folder, "documents"), pieces_path())


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document after removing passages of 50 bytes or more that an earlier one has."""
    return repeated_passages.without_repeated_passages(read_table(spark, folder, "documents"), length=50).drop("kept")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of the sources by weight takes of every document."""
    mix = mixing.mix_sources(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")

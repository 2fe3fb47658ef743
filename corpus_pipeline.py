"""The corpus pipeline: from raw documents to token ids, stage by stage.

Each stage takes (spark, docs, folder with the tables) and returns the documents it keeps, with
the same columns; the last returns token ids. `run` writes every stage's result to the session's
shared folder and reads it back for the next.

Rows without a doc_id are kept by the stages that drop documents, as nothing can name them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm import decontamination, personal_data, pieces, quality, simhash
from strata.llm.jobs import pieces_path
from strata.llm.tables import read_table, saved

LEAST_QUALITY = 0.5


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """`docs` without the documents whose doc_id is in `dropped`."""
    ids = saved(dropped.select("doc_id").where("doc_id is not null").distinct(), "dropped-documents")
    return docs.join(ids, "doc_id", "left_anti").select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    scores = quality.quality_scores(docs, read_table(spark, folder, "labels"))
    return _without(docs, scores.where(scores["score"] < LEAST_QUALITY))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return _without(docs, simhash.near_duplicate_groups(docs, shingle_words=4, max_bits=4).where("doc_id != component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return _without(docs, decontamination.benchmark_leaks(docs, read_table(spark, folder, "benchmark")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return personal_data.without_personal_data(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pieces.encode_texts(docs, pieces_path())


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return docs

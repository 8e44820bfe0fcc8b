"""From raw documents to packed training sequences.

``STAGES`` run in order, each on what the one before kept; ``run`` writes every
stage's result to the shared folder and reads it back for the next. Stages bound
the batches in which the session hands whole texts to Python.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm import packing, phrase_index, quality_rank, quality_rules, set_join
from tracklake.session import bound_batches, read_table, stored

#: The column with the rows' own keys.
ROW = "_row"


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality ranking takes for good ones."""
    bound_batches(spark)
    ranking = quality_rank.learn_ranking(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return quality_rank.score_quality(docs, ranking).where("quality_score >= 0.5").select(docs.columns)


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with enough words, little repetition and mostly content lines."""
    bound_batches(spark)
    field = quality_rules.learn_field(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return quality_rules.apply_rules(docs, field).where("kept").select(docs.columns)


def _numbered(docs: DataFrame) -> DataFrame:
    """A stored copy of ``docs`` with a key of its own for every row, as ``doc_id`` may be missing or repeated."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of every group of near copies.

    Copies have a Jaccard similarity of 0.8 or more over five-word shingles. Of
    repeated rows one stays, and rows without an id only where no copy has one.
    Texts without words have no copies.
    """
    bound_batches(spark)
    rows = _numbered(docs)
    groups = set_join.near_copies(rows, key=ROW, size=5, percent=80).select(ROW, "component")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.col(ROW).alias("row"))
    least = groups.join(rows.select(ROW, "doc_id"), ROW).groupBy("component").agg(F.min(order)["row"].alias(ROW))
    return rows.join(least, ROW, "left_semi").select(docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a ten-word phrase of a benchmark item; each row is judged by its own text."""
    bound_batches(spark)
    rows = _numbered(docs)
    _, matches = phrase_index.find_items(rows, read_table(spark, sf_dir, "benchmark"), key=ROW)
    hit = matches.where("kind = 'phrase'").select(F.col("doc").alias(ROW)).distinct()
    return rows.join(hit, ROW, "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents as pieces of sequences of 2,048 tokens.

    The tokenizer file lies in the folder that the environment variable
    ``TOKENIZER_DIR`` names.
    """
    bound_batches(spark)
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("quality rules", keep_by_rules),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the table of documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

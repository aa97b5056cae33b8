"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame that is
written to the shared folder and read back as the next stage's documents.  All
but the last return the columns of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import jaccard_join, packing, quality_classifier, quality_rules
from tidemark.llm.queries import KEEP_SCORE, learning_labels
from tidemark.llm.storage import read_table, stored


def _renamed(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but text and lang numbered, so that they can't clash with new ones."""
    return docs.select(*(F.col(f"`{c}`").alias(_name(i, c)) for i, c in enumerate(docs.columns)))


def _name(i: int, column: str) -> str:
    return column if column in ("text", "lang") else f"in_{i}"


def _as_before(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` under their own names again."""
    return rows.select(*(F.col(_name(i, c)).alias(c) for i, c in enumerate(docs.columns)))


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    A null text counts as an empty one.  Each row is judged by its text alone,
    so equal rows and rows without or with a repeated id stay or go by that.
    """
    model = quality_classifier.train(docs, learning_labels(spark, data_dir))
    scored = quality_classifier.score(_renamed(docs), model)
    return _as_before(scored.where(F.col("quality_score") >= KEEP_SCORE), docs)


def regular_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; null texts have no words and go."""
    common = quality_rules.common_words(docs)
    # Read twice, for the references and for the verdicts.
    measured = stored(quality_rules.measure(_renamed(docs), common), "quality-rules")
    judged = quality_rules.judge(measured, quality_rules.language_references(measured, common))
    return _as_before(judged.where("kept"), docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest doc_id, of each class of near-duplicates.

    Rows with the same doc_id stay or go together; rows without one stay.
    """
    classes = jaccard_join.near_duplicates(docs)
    repeats = classes.where("doc_id != class_id").select("doc_id")
    return docs.join(repeats, "doc_id", "left_anti").select(docs.columns)


def packed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("quality rules", regular_documents),
    ("near-duplicates", distinct_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; the places of the pieces that remain."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

"""Ready-to-run jobs over the tables of a data folder; each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    embedding_join,
    jaccard_join,
    language_id,
    packing,
    page_text,
    phrases,
    pieces,
    quality_classifier,
    quality_rules,
    token_counts,
    token_store,
)
from tidemark.llm.storage import read_table, stored
from tidemark.session import fresh_root


def token_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into a binary token store and report each one's place in it.

    One row per document, as read back from the store: doc_id, start (ids of
    all documents before it), n_tokens (end id included), ids_crc32.
    """
    path = fresh_root(spark, "token-store")
    token_store.write_tokens(read_table(spark, data_dir, "documents"), path)
    return token_store.read_tokens(spark, path, with_ids=False).drop("ids")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 1024 tokens; one row per piece."""
    return packing.pack(read_table(spark, data_dir, "documents"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents with the merge-type piece model and decode them again; digests of both."""
    return pieces.piece_digests(pieces.encode_pieces(read_table(spark, data_dir, "documents")))


def token_counts_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document under the unigram reading of the piece model."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"))


KEEP_SCORE = 0.3


def learning_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labels to learn from; a fifth of the documents is held out for measuring."""
    return read_table(spark, data_dir, "labels").where(~held_out())


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones that are not held out.

    One row per document: doc_id, held_out, score (0 to 1), predicted (1 from 0.3 up).
    """
    docs = read_table(spark, data_dir, "documents")
    model = quality_classifier.train(docs, learning_labels(spark, data_dir))
    score = F.col("quality_score")
    return quality_classifier.score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), score.alias("score"), (score >= KEEP_SCORE).cast("int").alias("predicted")
    )


RULE_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document, with its distances from the nearest language."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    common = quality_rules.common_words(docs)
    measured = stored(quality_rules.measure(docs, common).drop("text"), "quality-rules")
    judged = quality_rules.judge(measured, quality_rules.language_references(measured, common))
    return judged.select("doc_id", *RULE_COLUMNS, "character_distance", "word_distance")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near-duplicates and its number of links."""
    return jaccard_join.near_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's component of near-duplicates, its number of links and whether it is kept."""
    return embedding_join.near_duplicates(read_table(spark, data_dir, "embeddings"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    texts = page_text.extract(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page; the text model is learned from the documents."""
    model = language_id.train(read_table(spark, data_dir, "documents"))
    return language_id.identify(read_table(spark, data_dir, "pages"), *model)


TOXIC_SCORE = 0.7


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))

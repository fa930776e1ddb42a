"""Predefined corpus queries. Each takes a SparkSession and an input table directory, and reports on every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import (
    bpe,
    html_extraction,
    language_id,
    packing,
    quality,
    simhash,
    toxicity,
)
from orderloom.llm.columns import hex64
from orderloom.llm.html_examples import generate_example_pages
from orderloom.sources.feeds import read_input

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a decision tree trained on the example pages."""
    tree = html_extraction.train_block_tree(generate_example_pages(spark))
    pages = html_extraction.extract_main_text(
        read_input(spark, data_dir, "pages"), tree
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of four-word shingles and the minimum id in its connected component.

    Documents are connected when their Hamming distance is at most 4.
    """
    groups = simhash.find_near_duplicate_groups(
        read_input(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", hex64(F.col("fingerprint")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with one of four folds held out."""
    docs = read_input(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = toxicity.train_from_labels(
        docs.filter(~held_out), read_input(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.TOXICITY_THRESHOLD)
        .cast("int")
        .alias("predicted"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = bpe.load_vocabulary(BYTE_VOCABULARY, tokenizer_dir)
    return bpe.decode(
        bpe.encode(read_input(spark, data_dir, "documents"), vocabulary), vocabulary
    ).select(
        "doc_id",
        bpe.token_count(F.col("token_ids")).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    rules = quality.order_rules(quality.profile_rules(docs, quality.STYLE_RULES))
    return quality.quality_report(docs, rules).drop("text")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using dictionaries trained with one of three folds held out."""
    docs = read_input(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    return language_id.identify_languages(
        docs, language_id.train_dictionaries(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        F.col("lang_rejected").alias("rejected"),
    )


def packed_chunks(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the ``packing_manifest`` for all documents."""
    return packing_manifest(read_input(spark, data_dir, "documents"), tokenizer_dir)


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence, replacing its token ids with a checksum."""
    chunks = packing.split_into_chunks(
        bpe.encode(docs, bpe.load_vocabulary(WORD_VOCABULARY, tokenizer_dir))
    )
    return packing.assign_chunks_to_sequences(
        chunks.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)

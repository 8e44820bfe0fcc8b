"""Training-text jobs over a folder of tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm import infilling, license_scan, main_text, packing, phrase_index, quality_rank, quality_rules, set_join, sharding, source_divergence, token_files, toxicity, url_terms
from tracklake.session import read_table

#: Hosts and path starts with a standing verdict.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named or quoted in every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return license_scan.scan_licenses(docs).drop("text")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in forty contiguous shards of near-equal bytes."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("bytes"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    placed = sharding.balanced_shards(docs, ["doc_id"], F.col("bytes"), shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_terms.judge_urls(pages, rules=URL_RULES).drop("url")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words that lie in ten-word phrases of benchmark items."""
    words_of, matches = phrase_index.find_items(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    marked = phrase_index.mark_contaminated(words_of, matches)
    return marked.select(
        F.col("doc").alias("doc_id"), "n_words", "n_hit", "n_items",
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "n_near",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies: 85 % of four-word shingles in common."""
    grouped = set_join.near_copies(read_table(spark, folder, "documents"), size=4, percent=85)
    return grouped.withColumnRenamed("component", "component_id")


def _not_remainder(parts: int, held_out: int) -> Column:
    """Rows to learn from: all whose key's checksum does not leave ``held_out``."""
    return F.crc32(F.col("doc_id").cast("string")) % parts != held_out


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics of every document, and whether the quality rules keep it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    field = quality_rules.learn_field(docs, read_table(spark, folder, "labels"))
    return quality_rules.apply_rules(docs, field).drop("text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learnt without the held-out third of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    learnt = _not_remainder(3, 1)
    ranking = quality_rank.learn_ranking(docs, read_table(spark, folder, "labels"), learnt)
    scored = quality_rank.score_quality(docs, ranking)
    return scored.select(
        "doc_id", (~learnt).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learnt without the held-out quarter of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    learnt = _not_remainder(4, 2)
    channel = toxicity.channel_from(toxicity.count_letters(docs))
    lexicon = toxicity.learn_lexicon(docs, read_table(spark, folder, "labels"), channel, learnt)
    return toxicity.score_toxicity(docs, lexicon, channel).select(
        "doc_id", (~learnt).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).select(
        "page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens.

    The tokenizer file lies in the folder that the environment variable
    ``TOKENIZER_DIR`` names.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer)


def addressable_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as directly addressable token files; what the files hold of each, read back from them.

    The tokenizer file lies in the folder that the environment variable
    ``TOKENIZER_DIR`` names.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = token_files.write_token_files(read_table(spark, folder, "documents"), token_files.new_token_folder(spark), tokenizer)
    return token_files.read_token_files(files).withColumnRenamed("doc", "doc_id")


def infilling_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's form for fill-in-the-middle training, with checksums of the output and of the text rebuilt from it."""
    done = infilling.rearrange_for_infilling(read_table(spark, folder, "documents"))
    return done.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and each source's fifty most telling terms."""
    docs = read_table(spark, folder, "documents").select("lang", "source", "text")
    return source_divergence.compare_sources(source_divergence.count_terms(docs))

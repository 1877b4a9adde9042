"""Every operator applied to whole tables: functions of (spark, tables_dir) that return a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm import (
    byte_bpe,
    decontamination,
    language_id,
    lexical_search,
    mixing,
    near_duplicates,
    quality_rules,
    sharding,
    substring_dedup,
    surrogates,
    token_alignment,
    toxicity,
    url_filter,
)
from leadflow.sources.tables import table_path

SHARDS = 16
#: Host, path and verdict of the URL rules.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts behind the quality rules for every document, and whether it passes them."""
    docs = quality_rules.measure_quality(_table(spark, tables_dir, "documents"))
    m = F.col("measures")
    failed = (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return docs.select("doc_id", *[m[c].alias(c) for c in counts], failed.alias("base_failed"),
                       (~failed & quality_rules.passes(quality_rules.PROSE_RULES, m)).alias("kept"))


def language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; ``held_out`` marks the rest."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    prototypes = language_id.learn_prototypes(docs.filter(F.crc32(F.col("doc_id").cast("string")) % 4 != 2))
    return language_id.identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), prototypes).drop("text")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is toxic, from a chain over the judged labels, and the verdict."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    chain = toxicity.learn_chain(docs, _table(spark, tables_dir, "labels"), ["quality", "toxic"])
    scored = toxicity.score_toxicity(docs, chain)
    return scored.select("doc_id", (F.col("p_toxic") >= 0.5).alias("toxic"), F.col("p_toxic").alias("toxic_score"), F.col("p_quality").alias("quality_score"))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates of every document, and how many others are at least 0.8 similar."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents")).select("doc_id", "class_id", "n_links")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents drawn so that sources, languages and topics reach evened-out shares of the tokens."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", "lang", "text")
    return mixing.mix_sources(mixing.label_documents(docs, keep_text=False), ["source", "lang", "topic"], "n_tokens")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat an earlier passage, and the hash of what is left."""
    cut = substring_dedup.remove_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document in a uniform shuffle with equal row counts."""
    text = F.coalesce("text", F.lit(""))
    return sharding.shard_evenly(_table(spark, tables_dir, "documents").select("doc_id", "text"), SHARDS).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The URL rule that decides on every page, and its verdict."""
    rules = spark.createDataFrame(list(URL_RULES), "host string, path string, verdict string")
    return url_filter.filter_urls(_table(spark, tables_dir, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in passages of the benchmark, and of how many items."""
    found = decontamination.find_benchmark_text(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates, and how many were replaced."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, key="leadflow").select("doc_id", "text", F.size("entities").cast("long").alias("n_entities"))


def _tokenizer(file: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file)


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE and of a sentencepiece model line up in every document."""
    aligned = token_alignment.align_tokens(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json", tokenizer_dir),
                                           _tokenizer("piece_bpe_32k.model", tokenizer_dir))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    return token_alignment.score_links(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "pairs", "times")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that best match the words of each benchmark item."""
    index, n_docs = lexical_search.index_texts(_table(spark, tables_dir, "documents"))
    return lexical_search.search(index, n_docs, _table(spark, tables_dir, "benchmark"))


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many byte-level tokens every document has, and the hashes of their ids and of the bytes they decode to."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken", tokenizer_dir)
    encoded = byte_bpe.encode_texts(_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks).drop("text")
    ids = F.translate(F.col("token_ids").cast("string"), "[],", "")
    return byte_bpe.decode_ids(encoded, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))

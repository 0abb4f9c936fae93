"""Jobs over the tables of a folder: each reads {data_dir}/{table}.parquet whole and applies one operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root, scratch_path
from . import (
    benchmark_leaks,
    byte_shards,
    html_wrappers,
    language_id,
    sentencepiece_codec,
    simhash_groups,
    token_alignment,
    tokeniser_quality,
    toxicity,
    url_filters,
    web_archives,
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def piece_model() -> str:
    """The 32,000-piece byte-fallback vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    encoded = sentencepiece_codec.encode_documents(docs, piece_model()).drop("text")
    decoded = sentencepiece_codec.decode_documents(encoded, piece_model())
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        sha256(F.array_join(F.col("token_ids").cast("array<string>"), ",")).alias("ids_sha256"),
        sha256(F.col("text")).alias("decoded_sha256"))


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a SentencePiece vocabulary align in every document, with a digest of the groups."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    byte_level = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = token_alignment.align_documents(docs, byte_level, piece_model())
    return found.select(
        "doc_id", F.col("alignment.n_first").alias("n_a"), F.col("alignment.n_second").alias("n_b"), "alignment.n_groups",
        "alignment.n_links", "alignment.n_best", "alignment.count_sum",
        F.when(F.col("alignment.n_groups") > 0, sha256(F.col("alignment.groups"))).otherwise("").alias("groups_sha256"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = read(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_wrappers.extract_main_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


# Sites whose pages are let in or kept out whatever their words.
SITE_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    rules = [url_filters.site_rule(verdict, site) for verdict, site in SITE_RULES]
    rules += [url_filters.host_word_rule(word) for word in url_filters.UNWANTED_HOST_WORDS]
    return (url_filters.judge_urls(read(spark, data_dir, "pages").select("page_id", "url"), rules)
            .select("page_id", "host", "path", "rule", "verdict"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Deal all documents into shards of nearly equal bytes: the UTF-8 text and 8 bytes of framing each.

    Rows follow the checksum of their text, which mixes sources evenly over the
    shards and keeps copies of a text together.
    """
    docs = read(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(F.coalesce("text", F.lit(""))) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    dealt = byte_shards.byte_shards(docs, F.col("size"), F.col("text_crc32"), ["doc_id"], shards)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def document_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    grouped = simhash_groups.group_documents(read(spark, data_dir, "documents"), shingle_words=3, radius=3)
    return grouped.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in how many items."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = benchmark_leaks.find_leaks(docs, read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "leaks.n_words", "leaks.n_hit", F.size("leaks.items").cast("long").alias("n_items"),
        sha256(F.array_join("leaks.items", ",")).alias("items_sha256"), (F.col("leaks.n_hit") > 0).alias("contaminated"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives in the cluster's shared folder, and list the records read back from them.

    Bytes that cannot be read back stop the job, since pages would be missing.
    """
    path = scratch_path(spark, "page-archives")
    web_archives.write_archives(read(spark, data_dir, "pages"), path)
    lost = F.raise_error(F.concat_ws(" ", F.lit("unreadable bytes in"), "file", F.lit("from"), "start", F.lit("to"), "end"))
    return (web_archives.read_archives(spark, path, payloads=False)
            .filter(F.when(F.col("gap").isNull(), True).otherwise(lost.cast("boolean")))
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))


def checksum_part(doc_id: str, parts: int) -> Column:
    """A fixed part of the documents, by the checksum of the id as text."""
    return F.crc32(F.col(doc_id).cast("string")) % parts


def fit_document_toxicity(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Learn toxicity from the labels of four fifths of the documents; the rest is held out."""
    docs = (read(spark, data_dir, "documents").select("doc_id", "text", F.xxhash64("text").alias("checksum"))
            .filter((checksum_part("doc_id", 5) != 0) & (F.length("text") > 0)))
    labels = read(spark, data_dir, "labels").filter((checksum_part("doc_id", 5) != 0) & F.col("toxic").isNotNull())
    # Copies of a text count once, as in the samples that the model learns from.
    checked = docs.drop("text").join(labels, "doc_id").groupBy("checksum").agg(F.avg("toxic").alias("toxic"))
    prior = checked.agg(F.avg("toxic")).first()[0] or 0.0
    toxic = docs.join(labels.filter("toxic = 1").select("doc_id"), "doc_id", "left_semi")
    return toxicity.fit_toxicity(toxic, docs, prior, checksum="checksum")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with the fifth that the model never saw a label of marked."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, fit_document_toxicity(spark, data_dir), into="score")
    return scored.select("doc_id", (checksum_part("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of every document, and whether its text is fit for training."""
    docs = read(spark, data_dir, "documents").select("doc_id", "lang", "text")
    checkpoint_root(spark)
    measured = tokeniser_quality.measure_texts_of(docs, piece_model()).drop("text").checkpoint()
    return tokeniser_quality.judge_measured(measured).select(
        "doc_id", *[f"measures.{name}" for name in tokeniser_quality.COUNTS], "base_failed", "kept",
        *[f"measures.{name}" for name in tokeniser_quality.MEASURES])


def fit_document_languages(docs: DataFrame) -> language_id.LanguageModel:
    """Learn languages from three quarters of the documents; the rest is held out."""
    return language_id.fit_languages(docs.filter(checksum_part("doc_id", 4) != 2))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, with the quarter that the model never saw marked."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    judged = language_id.identify_language(docs.select("doc_id", "text"), fit_document_languages(docs))
    return judged.select("doc_id", (checksum_part("doc_id", 4) == 2).alias("held_out"),
                         F.col("language.lang").alias("lang_pred"), "language.score")

"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, docs, data_dir) and works on all that the one before
it kept. The first four return the columns of documents; the last adds ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglens.llm import benchmark_leaks, language_id, queries, sentencepiece_codec, simhash_groups, toxicity
from filinglens.llm.columns import free_name, quoted
from filinglens.session import scratch_path

LEAST_TOXIC_SCORE = 0.5
LEAST_LANGUAGE_SCORE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that score below the threshold of toxicity."""
    model = queries.fit_document_toxicity(spark, data_dir)
    score = free_name("toxicity", docs.columns)
    return (toxicity.score_toxicity(docs, model, into=score)
            .filter(F.col(score) < LEAST_TOXIC_SCORE).select(quoted(docs.columns)))


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the model tells with some certainty; letterless ones go."""
    model = queries.fit_document_languages(queries.read(spark, data_dir, "documents"))
    judged = free_name("language", docs.columns)
    return (language_id.identify_language(docs, model, into=judged)
            .filter((F.col(judged).lang != language_id.UNKNOWN) & (F.col(judged).score >= LEAST_LANGUAGE_SCORE))
            .select(quoted(docs.columns)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash_groups.drop_near_copies(docs, shingle_words=3, radius=3)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    leaks = free_name("leaks", docs.columns)
    found = benchmark_leaks.find_leaks(docs, queries.read(spark, data_dir, "benchmark"), into=leaks)
    return found.filter(F.col(leaks).n_hit == 0).select(quoted(docs.columns))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the ids of their whole texts."""
    return sentencepiece_codec.encode_documents(docs, queries.piece_model(), into="token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_identified),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written to the shared folder and read again."""
    docs = queries.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, "corpus-" + name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""From raw documents to training batches: quality, near duplicates, repeated passages, benchmark leaks, packing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtally.llm.decontamination import without_leaks
from streamtally.llm.length_buckets import pack
from streamtally.llm.ngram_join import one_of_each_group
from streamtally.llm.paragraph_dedup import without_repetitions
from streamtally.llm.passages import without_repeated_passages
from streamtally.llm.quality import abusive_words, accepted_documents, learn_quality
from streamtally.llm.tables import store
from streamtally.llm.token_shards import tokenizer_path, with_token_counts
from streamtally.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, fitted to these documents, accepts."""
    words = abusive_words(docs, read_table(spark, folder, "labels"))
    return accepted_documents(docs, learn_quality(docs, words), words)


def keep_one_of_alike(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: at least 80 % common five-word shingles."""
    return one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the paragraphs and passages that an earlier one has, exactly or nearly."""
    return without_repeated_passages(store(without_repetitions(docs), "without-paragraphs"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the table ``benchmark``."""
    return without_leaks(docs, read_table(spark, folder, "benchmark"))


def pack_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document with its training batch."""
    # Stored first: packing reads the lengths several times.
    return pack(store(with_token_counts(docs, tokenizer_path()), "token-counts"), "n_tokens")


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_alike),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``; each one's rows are stored before the next reads them."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

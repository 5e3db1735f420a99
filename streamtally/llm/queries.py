"""Jobs over the tables ``documents``, ``benchmark`` and ``embeddings`` of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.decontamination import benchmark_leaks
from streamtally.llm.language_id import identify_languages, learn_languages
from streamtally.llm.length_buckets import pack
from streamtally.llm.lexical_search import build_index, search
from streamtally.llm.license_scan import scan_licenses
from streamtally.llm.near_duplicates import near_duplicates
from streamtally.llm.paragraph_dedup import repeated_paragraphs
from streamtally.llm.passages import repeated_passages
from streamtally.llm.quality import abusive_words, learn_quality, score_quality
from streamtally.llm.tables import store
from streamtally.llm.token_shards import read_token_index, tokenizer_path, with_token_counts, write_token_shards
from streamtally.session import new_work_dir
from streamtally.sources.tables import read_table


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence statement in the documents, and where it stands."""
    return scan_licenses(read_table(spark, folder, "documents"))


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Place, size and checksum of every document in newly written token shards.

    Uses ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = new_work_dir(spark, "tokens") + "/blocks"
    write_token_shards(read_table(spark, folder, "documents"), tokenizer_path(), path)
    return read_token_index(spark, path)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to train on."""
    docs = read_table(spark, folder, "documents")
    words = abusive_words(docs, read_table(spark, folder, "labels"))
    return score_quality(docs, learn_quality(docs, words), words)


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with other values in it."""
    return benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def length_bucket_batches(spark: SparkSession, folder: str) -> DataFrame:
    """A training batch for every document, within a budget of model tokens and with little padding."""
    counted = with_token_counts(read_table(spark, folder, "documents").select("doc_id", "text"), tokenizer_path()).drop("text")
    return pack(store(counted, "token-counts"), "n_tokens")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a third of them, marked held_out, is never learned from."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    found = identify_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repetitions(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs and passages that repeat across the documents, and which occurrence of each stays.

    A paragraph is a line, alike or equal; ``paragraph`` is its number.  A
    passage repeats word for word anywhere in a text; ``first_word`` is where.
    """
    docs = read_table(spark, folder, "documents")
    return repeated_paragraphs(docs).unionByName(repeated_passages(docs), allowMissingColumns=True)


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 documents that share the most telling words with each benchmark item."""
    return search(build_index(read_table(spark, folder, "documents")), read_table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with at least 85 % common five-word shingles, and which one of each to keep."""
    return near_duplicates(read_table(spark, folder, "documents"), n=5, percent=85)

"""The operators applied to whole tables of a folder, with production settings.

Each function takes a session and the folder that holds the tables as Parquet.
Which rows a model may learn from is settled by a hash of their id, so results
on the others show how well it does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardspend.llm.decontamination import find_leaks
from cardspend.llm.language_id import fit_languages, identify_language
from cardspend.llm.lm import score_texts
from cardspend.llm.main_text import extract_main_text
from cardspend.llm.neighbours import build_index, search_index, usable_vectors
from cardspend.llm.ngram_join import near_duplicates
from cardspend.llm.packing import pack_documents
from cardspend.llm.quality import fit_quality, score_quality
from cardspend.llm.repeats import remove_repeats
from cardspend.llm.search import search_documents
from cardspend.llm.shards import shard_documents
from cardspend.llm.tokens import tokenizer_path
from cardspend.llm.warc import archive_pages

SHARDS, NEIGHBOURS, GOOD_QUALITY = 24, 10, 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(id_column: str, folds: int) -> Column:
    """Fold of a row: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document by the attention model and by word
    counts, both learned from four fifths of the documents."""
    held_out = fold("doc_id", 5) == 1
    scores = score_texts(table(spark, folder, "documents"), ~held_out, tokenizer_path("byte_bpe_50k.tiktoken"))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold items of the benchmark."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of the rest."""
    found = remove_repeats(table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Captures of all pages after they went through web archives."""
    found = archive_pages(table(spark, folder, "pages"))
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return found.select(*first, *(c for c in found.columns if c not in first))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in shards of equal counts, equal texts together."""
    found = shard_documents(table(spark, folder, "documents"), SHARDS)
    return found.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    docs, held_out = table(spark, folder, "documents"), fold("doc_id", 5) == 0
    found = identify_language(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels."""
    docs, held_out = table(spark, folder, "documents"), fold("doc_id", 4) == 2
    found = score_quality(docs, fit_quality(docs, table(spark, folder, "labels").where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by 85 % equal four-word shingles."""
    return near_duplicates(table(spark, folder, "documents"), size=4, percent=85)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest vectors to every hundredth one, among all."""
    vectors = usable_vectors(table(spark, folder, "embeddings"))
    return search_index(build_index(vectors, NEIGHBOURS + 1), vectors.where("vec_id % 100 = 0"), NEIGHBOURS)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(table(spark, folder, "pages"))


def item_results(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"), 10)

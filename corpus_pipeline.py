"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, as stored in
between, and the folder with the other tables. All but the last return the
columns of documents. Null and empty texts have no letters and go in the first
stage; the others keep them. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardspend.llm.decontamination import find_leaks
from cardspend.llm.language_id import fit_languages, identify_language
from cardspend.llm.ngram_join import near_duplicates
from cardspend.llm.packing import pack_documents
from cardspend.llm.queries import table
from cardspend.llm.repeats import remove_repeats
from cardspend.llm.tokens import tokenizer_path
from cardspend.session import materialize


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without those whose doc_id is in ``dropped``."""
    return docs.join(materialize(dropped.select("doc_id").distinct(), "dropped"), "doc_id", "left_anti").select(docs.columns)


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those in none of the languages that
    documents are marked with."""
    return without(docs, identify_language(docs, fit_languages(docs)).where("rejected"))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return without(docs, near_duplicates(docs).where("doc_id != component_id"))


def first_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages out of texts that documents with a smaller id have too."""
    kept = remove_repeats(docs, characters=True).where("n_removed > 0")
    kept = kept.select("doc_id", F.col("kept").cast("string").alias("_kept"))
    text = {"text": F.coalesce("_kept", "text")}
    if "n_chars" in docs.columns:
        length = F.char_length("_kept").cast(docs.schema["n_chars"].dataType)
        text["n_chars"] = F.when(F.col("_kept").isNull(), F.col("n_chars")).otherwise(length)
    return docs.join(kept, "doc_id", "left").withColumns(text).select(docs.columns)


def no_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return without(docs, find_leaks(docs, table(spark, folder, "benchmark")))


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("language", known_languages),
    ("near-duplicates", one_of_each),
    ("repeated passages", first_passages),
    ("decontamination", no_benchmark),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs if i == 0 else materialize(docs, "stage"), folder)
    return docs

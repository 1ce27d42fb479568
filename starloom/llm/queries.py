"""Each operator applied to its whole table of a data folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import bbit_minhash, fingerprint, grade_model, jaccard_join, line_dedup, packing, quality_rules, secrets, source_mix, token_files, warc
from starloom.llm.tokens import default_tokenizer
from starloom.sources.tables import read_table


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives, read them back and return what the records say."""
    records = warc.read_archives(warc.write_archives(read_table(spark, folder, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "problem")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edited form of it, and say how alike they are."""
    return fingerprint.fingerprint_edits(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    judged = quality_rules.judge_quality(read_table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select("row.doc_id", *(F.col(f"measures.{m}") for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
                         "base_failed", "kept", "quality", "votes")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back and return each document's place and checksum."""
    return token_files.read_token_files(spark, token_files.write_token_files(read_table(spark, folder, "documents"), default_tokenizer()))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of at most 1,024 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), default_tokenizer())


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without their source's headers and footers, and without lines that a large share of its documents repeat."""
    cleaned = line_dedup.drop_boilerplate(read_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return cleaned.select("row.doc_id", "row.source", F.col("cleaned").alias("text"), "dropped")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, with how many look live and how many are copied examples."""
    found = secrets.find_secrets(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(F.col("repository").alias("doc_id"), count("assign"), count("access"), count("hex"), F.sha2(secrets.span_list(base), 256).alias("base_sha256"),
                        secrets.span_list(F.col("spans")).alias("spans"), F.size(F.filter("spans", lambda s: s["live"])).alias("n_live"),
                        F.size(F.filter("spans", lambda s: ~s["live"])).alias("n_copied"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much a mix of all sources to target weights takes from every document, in words."""
    return source_mix.taken_by_document(read_table(spark, folder, "documents"), source_mix.word_count(F.col("text")))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Grade all documents by their good marks (well written, not toxic), 0 to 2; keep those that probably have both."""
    documents, labels = read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "labels")
    rating = F.col("quality") + 1 - F.col("toxic")
    model = grade_model.train(documents, labels.select("doc_id", rating.alias("grade")))
    return grade_model.select_by_grade(documents, model, wanted=2).select("row.doc_id", "expected", "reaches", "kept")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of shingles and its group of near duplicates."""
    return jaccard_join.near_duplicates(read_table(spark, folder, "documents"))


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of word pairs, its group of texts with mostly the same ones, and whether it is the group's first."""
    return bbit_minhash.near_duplicates(read_table(spark, folder, "documents"))

"""One query per operator over the tables of a folder, with production settings."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwise.llm import decontamination, fingerprints, language, line_dedup, manifest, near_duplicates, perplexity, personal_data, pieces, ranked_search, secrets, token_store, web_archive
from batchwise.session import new_work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_id_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids, read them back by key, and return where
    each begins, how many ids it has, and a checksum of them."""
    path = tokenizer_file("word_bpe_49k.json")
    store = token_store.write_token_store(
        read_table(spark, folder, "documents"), new_work_dir(spark, "token-store"), lambda: token_store.word_encoder(path), end_id=2
    )
    return token_store.read_token_store(spark, store).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents as sentence pieces, decode them, and return digests of both."""
    coded = pieces.encode_pieces(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"), decode=True)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; a quarter of them is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language.identify_languages(read_table(spark, folder, "documents"), learn_from=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether its words and perplexity pass."""
    scores = perplexity.score_documents(read_table(spark, folder, "documents"), new_work_dir(spark, "perplexity"))
    return perplexity.judge_documents(scores).select(
        F.col("key").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_perplexity"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to."""
    return near_duplicates.near_duplicate_classes(read_table(spark, folder, "documents"), new_work_dir(spark, "near-duplicates"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the numbers of its lines that match an earlier line."""
    docs = read_table(spark, folder, "documents")
    lines = line_dedup.later_matches(docs, new_work_dir(spark, "line-dedup"))
    removed = lines.groupBy("doc_id").agg(F.sort_array(F.collect_set("line_no")).alias("removed_lines"))
    found = docs.select("doc_id").join(removed, "doc_id", "left")
    return found.select("doc_id", F.coalesce(F.size("removed_lines"), F.lit(0)).cast("long").alias("n_removed"), "removed_lines")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold a benchmark item, whole or with a few words changed."""
    return decontamination.find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data: counts by kind, a digest of the
    spans that have a fixed form, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"), new_work_dir(spark, "personal-data"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    fixed = F.filter("spans", lambda s: s["kind"] != "id")
    return found.select(
        "doc_id", *[count(k) for k in personal_data.PATTERNS], F.sha2(span_text(fixed), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans")
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets: counts by kind, a digest of the spans that
    have a fixed form, and all spans."""
    found = secrets.find_secrets(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    fixed = F.filter("spans", lambda s: s["kind"] != "novel")
    return found.select("doc_id", *[count(k) for k in secrets.KINDS[:3]], F.sha2(span_text(fixed), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files, repeated payloads as revisits, and read them back."""
    archive = new_work_dir(spark, "web-archive")
    web_archive.write_archive(read_table(spark, folder, "pages"), archive)
    return web_archive.read_archive(spark, archive).select(F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document, and how near it is to that of the half-edited text and
    to that of the next document."""
    found = fingerprints.fingerprint_edits(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprints.fingerprint_text(F.col("print")).alias("fingerprint"),
        fingerprints.fingerprint_text(F.col("edited_print")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The hash tree over all documents by source, and the proof of every document, tried on texts of which
    a fifth is changed to lower case."""
    docs = read_table(spark, folder, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, manifest.leaf_hash(*fields, lower))
    leaves = docs.select(F.col("source").alias("group"), F.col("doc_id").alias("key"), manifest.leaf_hash(*fields, F.col("text")).alias("leaf"), tampered.alias("tampered"))
    proved = manifest.build_manifest(leaves, new_work_dir(spark, "manifest"))
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    folded = manifest.fold(F.coalesce("tampered", "leaf"), F.col("path"))
    return proved.select(
        F.col("key").alias("doc_id"), "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that best match the words of each benchmark item."""
    work = new_work_dir(spark, "search")
    index = ranked_search.index_documents(read_table(spark, folder, "documents"), f"{work}/index")
    found = ranked_search.search(index, read_table(spark, folder, "benchmark"), f"{work}/items")
    return found.select(F.col("item").alias("item_id"), "rank", F.col("key").alias("doc_id"), "score")

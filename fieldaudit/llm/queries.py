"""Jobs over whole tables: each reads its tables from a folder and returns one row per item.

Long results such as texts and token lists are reported by length and SHA-256,
so that two runs, or two engines, can be compared without moving the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldaudit.llm import alignment, bpe, chat, decontamination, divergence, jaccard, katz, pii, quality, repeats, rules, toxicity, warc
from fieldaudit.runtime import load, materialize, run_dir


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document, list the rules it fails and keep or reject it."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    ledger = rules.apply_policy(rules.build_ledger(docs), "v1")
    base = F.col("failures").bitwiseAND(F.lit(rules.policy_mask("base"))) != 0
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base.alias("base_failed"), "kept", "failures")


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Format every conversation of ``turns`` and report what is read back from the formatted text."""
    back = chat.read_back(chat.format_chats(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join("loss_texts", "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def tokenizer_definition(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file of the folder named by ``TOKENIZER_DIR``."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def piece_model(name: str = "piece_bpe_32k.model") -> bytes:
    """A piece tokenizer's file of the same folder."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document into tokens and decode it again."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    definition = tokenizer_definition()
    tokens = bpe.encode(docs, definition).drop("text")
    both = bpe.decode(tokens, definition)
    return both.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the words of every document that repeat a benchmark item, and name the items."""
    hits = decontamination.find_hits(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page into archives that hold equal payloads once, and list what they hold."""
    out = run_dir(spark, "page_archives")
    warc.write_archives(warc.resolve_revisits(load(spark, tables_dir, "pages")), out)
    return warc.read_archives(spark, out).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose four-word shingles overlap by 85% or more."""
    return jaccard.link_documents(load(spark, tables_dir, "documents"), words=4, percent=85)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a language model learnt from six sevenths of them."""
    docs = load(spark, tables_dir, "documents")
    return katz.score_documents(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for quality, learning from three quarters of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = load(spark, tables_dir, "labels").where(~held_out)
    scores = quality.score_documents(load(spark, tables_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the personal data of every document: certain spans, and those that the trees add."""
    found = pii.find_candidates(load(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
    found = materialize(found, run_dir(spark, "personal_data"))
    spans = pii.add_spans(found, pii.fit(found))
    counts = [F.size(F.filter("certain", lambda s: s["kind"] == F.lit(i))).cast("long").alias(f"n_{k}") for i, k in enumerate(pii.KINDS)]
    return spans.select("doc_id", *counts, F.sha2(pii.spans_text(F.col("certain")), 256).alias("base_sha256"),
                        pii.spans_text(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every byte that lies in a 400-byte string found elsewhere in the documents."""
    kept = repeats.remove_repeats(load(spark, tables_dir, "documents"), 400)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align the tokens of a byte-level and a piece tokenizer over every document."""
    aligned = alignment.align(load(spark, tables_dir, "documents"), tokenizer_definition("byte_bpe_50k.json"), piece_model())
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    written = materialize(aligned.withColumn("groups", groups), run_dir(spark, "aligned_tokens"))
    return alignment.count_links(written).select(
        "doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups", "n_links", "n_best", "count_sum",
        F.col("groups").alias("groups_sha256"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the word use of all sources of each language, and name the terms that tell a source apart."""
    return divergence.audit(load(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity, learning from two thirds of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = load(spark, tables_dir, "labels").where(~held_out)
    scores = toxicity.score_documents(load(spark, tables_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "n_clauses")

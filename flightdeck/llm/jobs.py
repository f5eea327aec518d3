"""Corpus jobs: each reads whole tables from ``data_dir`` and returns a DataFrame.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.chat import format_chats, learned_text, parse_chat, text_parts
from flightdeck.llm.decontaminate import mark_overlaps
from flightdeck.llm.html import extract_text
from flightdeck.llm.language import fit_languages, identify_language
from flightdeck.llm.merkle import fold_path, path_digest, prove_rows, row_digest
from flightdeck.llm.mixing import plan_mix
from flightdeck.llm.nearest import top_matches
from flightdeck.llm.ngram_join import similar_documents
from flightdeck.llm.quality import fit_quality, score_quality
from flightdeck.llm.ranked_search import rank_documents
from flightdeck.llm.scoring import score_texts
from flightdeck.llm.vectors import link_vectors
from flightdeck.llm.warc import capture_runs, merge_captures, write_warc
from flightdeck.session import scratch_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fold(folds: int, chosen: int) -> Column:
    """Whether a document is in one of ``folds`` folds by the CRC-32 of its id; false without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == chosen, F.lit(False))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and return the merged capture history, one row per page.

    The pages have no capture time; the second that their id counts from 2020 on
    stands for it, which keeps their order."""
    pages = table(spark, data_dir, "pages")
    second = F.timestamp_seconds(F.coalesce("page_id", F.lit(0)) + 1577836800)
    path = scratch_path(spark, "warc")
    write_warc(pages.select(F.col("page_id").alias("record_id"), "url", second.alias("captured_at"), F.col("html").alias("payload")), path)
    history = merge_captures(capture_runs(spark, path))
    return history.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "part", "place")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    documents = table(spark, data_dir, "documents")
    held_out = fold(5, 0)
    parser = fit_languages(documents.where(~held_out & F.col("doc_id").isNotNull()))
    return identify_language(documents.select("doc_id", held_out.alias("held_out"), "text"), parser, ["doc_id", "held_out"])


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = extract_text(table(spark, data_dir, "pages"), ["page_id", "url"])
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document the benchmark holds, and which items."""
    marked = mark_overlaps(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), keep=["doc_id"])
    found = F.col("overlap")
    return marked.select(
        "doc_id",
        found["n_words"].alias("n_words"),
        found["n_hit"].alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["items"], ",").cast("binary"), 256).alias("items_sha256"),
        (found["n_hit"] > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of three quarters of them."""
    documents, held_out = table(spark, data_dir, "documents"), fold(4, 2)
    machine = fit_quality(documents, table(spark, data_dir, "labels").where(~held_out))
    scored = score_quality(documents.select("doc_id", held_out.alias("held_out"), "text"), machine, ["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    return plan_mix(table(spark, data_dir, "documents"))


def similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_documents(table(spark, data_dir, "documents"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of every document under a model of six sevenths of them."""
    held_out = fold(7, 2)
    documents = table(spark, data_dir, "documents").select("doc_id", held_out.alias("held_out"), (~held_out).alias("learn"), "text")
    return score_texts(documents, "learn", ["doc_id", "held_out"])


def vector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-equal embeddings: how many each has, and which one stands for them."""
    return link_vectors(table(spark, data_dir, "embeddings"))


def audit_documents(documents: DataFrame) -> DataFrame:
    """Build the hash tree of ``documents`` and find the texts that changed on their way.

    ``delivered`` is each row's text as it arrived.  The root is recomputed from it and the
    proof of the row, and the row is ``verified`` if that gives the root of the tree."""
    head = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = documents.select("doc_id", "lang", row_digest(*head, F.col("text")).alias("leaf"), row_digest(*head, F.col("delivered")).alias("arrived"))
    proven = prove_rows(leaves, "leaf", "lang", "doc_id")
    path, folded = F.col("path"), fold_path(F.col("arrived"), F.col("path"))
    checked = proven.select("doc_id", "leaf", F.col("part_root").alias("subroot"), "root", path_digest(path).alias("proof_sha256"), folded.alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe each by what is read back from its formatted text."""
    chats = format_chats(turns.withColumn("parts", text_parts(F.col("text"))))
    said = F.transform(parse_chat(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = learned_text(F.col("formatted"), F.col("loss_spans"))
    return chats.select(
        "conv_id",
        F.size(said).cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, "").cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_matches(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that are closest to each benchmark item in their words."""
    return rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))

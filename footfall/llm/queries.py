"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and runs over full tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.decontamination import find_contamination
from footfall.llm.licences import scan_licences
from footfall.llm.lm_scoring import score_documents
from footfall.llm.mixing import cycled_weights, plan_mix
from footfall.llm.pii import find_pii, train_pii_model
from footfall.llm.pii_candidates import BASE_KINDS, KINDS
from footfall.llm.pii_examples import generate_synthetic_examples
from footfall.llm.quality import METRIC_COLUMNS, evaluate_documents
from footfall.llm.simhash import find_near_duplicates
from footfall.llm.tables import BENCHMARK, DOCUMENTS, PAGES
from footfall.llm.token_files import read_token_files, write_token_files
from footfall.llm.tokenizing import TextEncoder
from footfall.llm.warc import read_warc, resolve_revisits, write_warc
from footfall.plans.scratch import scratch_path

SOURCE_WEIGHTS = {"source": cycled_weights(5, 2, 1)}
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and which items it matches."""
    contamination_df = find_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its source's block status, and whether it is kept."""
    return evaluate_documents(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host_junk_rate",
        "host_blocked",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC archives and read back the record metadata for each page."""
    folder = scratch_path(spark, "warc")
    write_warc(PAGES.read(spark, data_dir), folder)
    columns = "page_id", "payload_bytes", "payload_digest", "record_type"
    records_df = read_warc(spark, folder, with_payloads=False)
    resolved_df = resolve_revisits(
        records_df.select(*columns, "record_id", "refers_to_id")
    )
    return resolved_df.select(*columns, "refers_to")


def _format_spans(spans: Column) -> Column:
    """Format position-sorted spans as comma-separated ``kind:start:end``, in ``KINDS`` order."""
    spans_by_kind = F.transform(
        F.lit(list(KINDS)),
        lambda kind: F.filter(spans, lambda span: span["kind"] == kind),
    )
    formatted = F.transform(
        F.flatten(spans_by_kind),
        lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
    )
    return F.array_join(formatted, ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of each document's base spans, plus all spans the model redacts."""
    pii_df = find_pii(
        DOCUMENTS.read(spark, data_dir),
        train_pii_model(generate_synthetic_examples(spark)),
    )
    counts = (
        F.expr(f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}")
        for kind in BASE_KINDS
    )
    return pii_df.withColumn(
        "base", F.filter("spans", lambda span: span["base"])
    ).select(
        "doc_id",
        *counts,
        F.sha2(_format_spans(F.col("base")), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def store_tokens(
    docs: DataFrame, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files to ``folder`` and read back ``doc_id, start, n_tokens, ids_crc32``.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
    environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(docs, folder, TextEncoder(tokenizer_path, EOS_TOKEN_ID))
    tokens_df = read_token_files(docs.sparkSession, folder, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and return each document's offset and checksum."""
    return store_tokens(DOCUMENTS.read(spark, data_dir), scratch_path(spark, "tokens"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicates(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        "component_size",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram language model."""
    return score_documents(DOCUMENTS.read(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many copies of each document are needed to reach the target source weights."""
    return plan_mix(DOCUMENTS.read(spark, data_dir), SOURCE_WEIGHTS).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "source_target AS target",
        "taken",
        "rate",
        "copies",
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences that each document declares, with the matching sentences."""
    return scan_licences(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        F.array_join("licences", ",").alias("licences"),
        "category",
        F.array_join("sentences", ",").alias("sentences"),
    )

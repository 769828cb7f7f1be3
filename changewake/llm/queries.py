"""Predefined queries that run the corpus operators on a directory containing `corpus.TABLES`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from changewake.llm.corpus import is_held_out, read_table
from changewake.llm.decontamination import find_benchmark_overlaps
from changewake.llm.language_model import score_documents
from changewake.llm.licences import scan_licences
from changewake.llm.packing import pack_pieces
from changewake.llm.repeats import remove_repeats
from changewake.llm.secret_scan import (
    KINDS,
    PATTERNS,
    find_secrets,
    infer_formats,
    labelled_credentials,
)
from changewake.llm.simhash import simhash_groups
from changewake.llm.spotsigs import spotsig_groups
from changewake.llm.tokens import tokenize_and_chunk, get_tokenizer_path
from changewake.llm.toxicity import DEFAULT_THRESHOLD, score_toxicity

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048

# Notice phrases that the licence report counts separately.
BASE_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence, offset and checksum of each document piece."""
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenize_and_chunk(docs, get_tokenizer_path(TOKENIZER), SEQUENCE_TOKENS)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents containing a verbatim or edited benchmark item, with the matched item."""
    return find_benchmark_overlaps(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure spans of 50+ bytes duplicated from earlier documents and hash the remaining text."""
    return remove_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "cast(size(spans) AS bigint) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secret spans in each document; the base columns cover only the fixed patterns.

    Each span covers the full match, so an assignment's span starts at its keyword.
    """

    def format_spans_sql(spans_sql: str) -> str:
        sort_key = f"struct(s.match_start, array_position(array{KINDS}, s.kind), s.kind, s.end)"
        sorted_spans = f"sort_array(transform({spans_sql}, s -> {sort_key}))"
        formatted_span = "concat_ws(':', m.kind, m.match_start, m.end)"
        return f"array_join(transform({sorted_spans}, m -> {formatted_span}), ',')"

    docs = read_table(spark, data_dir, "documents")
    base_spans_sql = f"filter(spans, s -> s.kind IN {tuple(PATTERNS)})"
    return find_secrets(docs, infer_formats(labelled_credentials(docs))).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERNS
        ),
        f"sha2({format_spans_sql(base_spans_sql)}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
        "array_max(spans.evidence) AS best_evidence",
    )


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence terms; the base columns cover only `BASE_NOTICES`."""
    return (
        scan_licences(read_table(spark, data_dir, "documents"))
        .selectExpr(
            "*", f"filter(notices, notice -> notice.phrase IN {BASE_NOTICES}) AS base"
        )
        .selectExpr(
            "doc_id",
            "n_words",
            "cast(size(base) AS bigint) AS n_base",
            "array_min(base.word) AS first_word",
            "array_max(base.word) AS last_word",
            "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
            "array_join(labels, ',') AS labels",
            "score",
            "expression",
            "category",
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training.

    ``predicted`` uses the default threshold, and ``rejected`` uses the per-language threshold.
    """
    held_out = is_held_out(3)
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out)
    return score_toxicity(
        read_table(spark, data_dir, "documents"), train_labels
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability, holding out a fifth of the corpus from training."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(docs, ~is_held_out(5)).selectExpr(
        "doc_id",
        "NOT trained AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_score AS base_score",
        "score",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and component (Hamming distance <= 2)."""
    docs = read_table(spark, data_dir, "documents")
    return simhash_groups(docs, shingle_words=3, max_distance=2).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def spotsig_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component at a SpotSigs Jaccard threshold of 0.8."""
    return spotsig_groups(read_table(spark, data_dir, "documents"))

"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
processes the previous stage's full output. All but the last preserve the columns of ``docs``,
including extra ones. Null text is treated as empty, rows without a ``doc_id`` are dropped, and
every stage accepts empty input. Duplicate rows remain until the near-duplicate stage removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from changewake.llm.corpus import read_table
from changewake.llm.decontamination import drop_contaminated
from changewake.llm.packing import pack_pieces
from changewake.llm.queries import SEQUENCE_TOKENS, TOKENIZER
from changewake.llm.secret_scan import (
    infer_formats,
    labelled_credentials,
    redact_secrets,
)
from changewake.llm.simhash import drop_near_duplicates
from changewake.llm.tokens import tokenize_and_chunk, get_tokenizer_path
from changewake.llm.toxicity import drop_toxic
from changewake.session import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster connected by SimHash Hamming distance <= 2."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or edited."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping the documents that contain them."""
    return redact_secrets(docs, infer_formats(labelled_credentials(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a packed sequence."""
    chunks = tokenize_and_chunk(docs, get_tokenizer_path(TOKENIZER), SEQUENCE_TOKENS)
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("secret_scan", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

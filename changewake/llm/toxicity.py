"""Toxicity scoring with a convolutional classifier and per-language thresholds."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    xxhash64,
)

from changewake.llm.arrays import split_batches
from changewake.llm.corpus import select_texts, exclude_documents
from changewake.llm.text_cnn import embedding_rows, score, train
from changewake.llm.words import hash_words
from changewake.operators.skew import salted_join
from changewake.session import materialize

DEFAULT_THRESHOLD = 0.7
MAX_EXAMPLES = 20_000
MAX_EXAMPLE_BYTES = 32 << 20

# Number of cross-validation folds used to score the training sample for calibration.
_NUM_FOLDS = 3
# A language's threshold shifts by 0.1 only if that avoids more than one misclassification.
_THRESHOLD_SHIFT_PENALTY = 10
_SCORING_BATCH_BYTES = 1 << 18


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``score``, per-language ``threshold`` and ``rejected`` flag.

    The classifier is trained on the full texts of a sample of ``labels (doc_id, toxic)``, capped by
    both limits. Thresholds are calibrated on all labeled documents, using out-of-fold scores for
    the training sample. A score depends only on the text, and a document is rejected if its score
    is at or above the threshold.

    Labels other than 0 and 1 are ignored, and conflicting labels resolve to 1. Unless both classes
    are present, every score is 0. Null and empty texts are scored as texts without words. A null
    ``lang`` is treated as a separate language. Rows with a null id are dropped, and duplicate rows
    are each scored.
    """
    labels = (
        labels.filter("doc_id IS NOT NULL AND cast(toxic AS int) IN (0, 1)")
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
    )
    sample = broadcast(
        _sample_labels(select_texts(docs), labels, max_examples, max_example_bytes)
    )
    features, metadata = _collect_training_examples(docs, sample)
    out_of_fold_scores = docs.sparkSession.createDataFrame(
        _score_out_of_fold(features, metadata)
    )
    scores = materialize(classify(docs, train(features, metadata["toxic"].to_numpy())))

    holdout_labels = labels.join(sample, "doc_id", "left_anti")
    holdout_scores = scores.join(holdout_labels, "doc_id").select(
        "lang", "toxic", "score"
    )
    thresholds = calibrate_thresholds(holdout_scores.unionByName(out_of_fold_scores))
    return (
        salted_join(scores, thresholds, ["lang"], ["doc_id"], "left")
        .selectExpr(
            "doc_id", "score", f"coalesce(threshold, {DEFAULT_THRESHOLD}D) AS threshold"
        )
        .selectExpr("*", "score >= threshold AS rejected")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop rows that have a null id or that `score_toxicity` rejects, leaving the rest unchanged."""
    return exclude_documents(docs, score_toxicity(docs, labels).filter("rejected"))


def fit_classifier(docs: DataFrame, sample: DataFrame) -> dict[str, np.ndarray]:
    """Train weights for `classify` on labels ``(doc_id, toxic)``. The texts must fit in memory."""
    features, metadata = _collect_training_examples(docs, sample)
    return train(features, metadata["toxic"].to_numpy())


def classify(docs: DataFrame, weights: dict[str, np.ndarray]) -> DataFrame:
    """Score documents with trained weights, returning ``doc_id``, ``lang`` and ``score``."""
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(weights)

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, limit=_SCORING_BATCH_BYTES):
            words = hash_words(batch["text"])
            scores = score(
                broadcast_weights.value, embedding_rows(words), np.diff(words.offsets)
            )
            yield batch.select(["doc_id", "lang"]).append_column(
                "score", pa.array(scores)
            )

    return _with_lang(docs).mapInArrow(
        score_batches, "doc_id bigint, lang string, score double"
    )


def calibrate_thresholds(scored: DataFrame) -> DataFrame:
    """Return the per-language ``threshold`` that minimizes errors on ``(lang, score, toxic)``."""
    histogram = scored.groupBy(
        "lang", "toxic", expr("floor(score * 100) AS percent")
    ).count()
    error_counts = (
        histogram.selectExpr("*", "explode(sequence(5, 95)) AS cut")
        .groupBy("lang", expr("cut / 100 AS threshold"))
        .agg(expr("sum(if((percent >= cut) = (toxic = 1), 0, count)) AS mistakes"))
    )
    shift = f"abs(threshold - {DEFAULT_THRESHOLD}D)"
    cost = f"struct(round(mistakes + {_THRESHOLD_SHIFT_PENALTY} * {shift}, 6), {shift}, threshold)"
    return error_counts.groupBy("lang").agg(
        expr(f"min_by(threshold, {cost}) AS threshold")
    )


def _sample_labels(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Return a deterministic pseudo-random sample of labels within the row and byte limits."""
    sizes = docs.groupBy("doc_id").agg(
        F.sum(octet_length("text") + lit(16)).alias("size")
    )
    sample = (
        labels.join(sizes.filter(col("size") <= max_bytes), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
        .toArrow()
    )
    num_rows = np.searchsorted(np.cumsum(sample["size"].to_numpy()), max_bytes, "right")
    return docs.sparkSession.createDataFrame(
        sample.slice(0, num_rows).select(["doc_id", "toxic"])
    )


def _with_lang(docs: DataFrame) -> DataFrame:
    return select_texts(
        docs, coalesce(col("lang").cast("string"), lit("")).alias("lang")
    )


def _collect_training_examples(
    docs: DataFrame, sample: DataFrame
) -> tuple[list[np.ndarray], pa.Table]:
    """Collect the sample's embedding rows and ``(lang, toxic, fold)`` in a deterministic order.

    Duplicate texts are assigned to the same fold to prevent leakage between folds.
    """
    examples = (
        _with_lang(docs)
        .join(sample.select("doc_id", "toxic"), "doc_id")
        .selectExpr("*", f"pmod(xxhash64(text), {_NUM_FOLDS}) AS fold")
        .toArrow()
    )
    features = []
    for batch in split_batches(examples.to_batches(), limit=_SCORING_BATCH_BYTES):
        words = hash_words(batch["text"])
        features += np.split(embedding_rows(words), words.offsets[1:-1])
    order = pc.sort_indices(
        examples, [("doc_id", "ascending"), ("text", "ascending")]
    ).to_numpy()
    metadata = examples.select(["lang", "toxic", "fold"]).take(order)
    return [features[i] for i in order], metadata


def _score_out_of_fold(features: list[np.ndarray], metadata: pa.Table) -> pa.Table:
    """Return each example's ``(lang, toxic, score)`` from a model trained on the other folds."""
    labels = metadata["toxic"].to_numpy()
    folds = metadata["fold"].to_numpy()
    scores = np.zeros(len(features))
    for fold in np.unique(folds):
        train_indices = np.flatnonzero(folds != fold)
        weights = train([features[i] for i in train_indices], labels[train_indices])
        for i in np.flatnonzero(folds == fold):
            scores[i] = score(weights, features[i], np.array([len(features[i])]))[0]
    return metadata.select(["lang", "toxic"]).append_column("score", pa.array(scores))

"""Document scoring with a hidden Markov language model trained on the corpus itself.

The hidden states emit *symbols*. Each frequent token has a dedicated symbol. Other tokens are
hashed into classes by their first and last characters, and drawn from their class in proportion to
their count plus 0.5; each class also reserves one slot for out-of-vocabulary tokens. This bounds
the model size, while the vocabulary remains a DataFrame that grows with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
)

from changewake.llm.arrays import (
    to_binary_array,
    split_batches,
    cut,
    flatten_strings,
    to_list_array,
    mix64,
    lengths_to_offsets,
    segment_ids,
)
from changewake.llm.corpus import select_texts
from changewake.llm.hmm import Hmm, add_expected_counts, log10_likelihoods
from changewake.session import materialize

# Words are never empty, so the empty string is safe to use as the end-of-text token.
END = ""
PSEUDOCOUNT = 0.5

_SYMBOL_DTYPE = np.dtype("<u2")
_NUM_TOKEN_CLASSES = 2048
_MAX_DEDICATED_SYMBOLS = 30_000
_MIN_DEDICATED_SYMBOL_COUNT = 5
_MAX_BROADCAST_BYTES = 64
# Fraction of the corpus counts added to every state, so that no emission probability is zero.
_EMISSION_PRIOR = 0.002
_INITIAL_SELF_TRANSITION_PROB = 0.7
_TEXT_BATCH_BYTES = 4 << 20
_TRAINING_BATCH_BYTES = 1 << 19

_ENCODED_SCHEMA = (
    "doc_id bigint, trained boolean, symbols binary, n_known bigint, log_counts double, "
    "rare array<string>"
)


def score_documents(
    docs: DataFrame,
    is_training: Column,
    states: int = 16,
    iterations: int = 4,
    sequence_tokens: int = 256,
    broadcast_tokens: int = 250_000,
) -> DataFrame:
    """Train on the rows matching ``is_training``, then score every row.

    Text is split on ASCII whitespace, with A-Z lowercased and one `END` token appended. Returns
    ``doc_id``, a ``trained`` flag, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` (the corpus-wide total), ``unigram_score`` and ``score``: the log10 probability
    of the whole text under a unigram model with add-0.5 smoothing, and under the HMM.

    Baum-Welch splits each training text into sequences of ``sequence_tokens``. Counts are broadcast
    for at most ``broadcast_tokens`` short, frequent tokens; the rest use a shuffle join.

    Null or empty text yields only the end token. Rows with a null id are dropped; duplicate rows
    are each counted and scored. A null condition is treated as false. With no training rows, every
    token is out of vocabulary.
    """
    docs = select_texts(docs, coalesce(is_training, lit(False)).alias("trained"))
    vocabulary = materialize(
        docs.filter("trained")
        .select("text")
        .mapInArrow(_count_tokens, "token string, count bigint")
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
    )
    vocab_size, total_tokens = vocabulary.selectExpr(
        "count(*)", "coalesce(sum(count), 0)"
    ).first()
    cutoff = _frequency_cutoff(vocabulary, broadcast_tokens)
    is_frequent = expr(
        f"count > {cutoff} AND octet_length(token) <= {_MAX_BROADCAST_BYTES}"
    )
    frequent_vocab = vocabulary.filter(is_frequent).toArrow()
    frequent_vocab = frequent_vocab.sort_by(
        [("count", "descending"), ("token", "ascending")]
    ).combine_chunks()
    rare_vocab = vocabulary.filter(~is_frequent)

    encoded = materialize(
        _encode(docs, frequent_vocab).withColumn("row", monotonically_increasing_id())
    )
    masses = _symbol_masses(frequent_vocab, rare_vocab)
    model = baum_welch(
        encoded.filter("trained"), masses, states, iterations, sequence_tokens
    )

    # Rare tokens were encoded as out of vocabulary. Correct the scores for those seen in training.
    rare_corrections = (
        encoded.select("row", explode("rare").alias("token"))
        .join(rare_vocab.hint("shuffle_hash"), "token")
        .groupBy("row")
        .agg(
            expr("count(*) AS n_rare"),
            expr(f"sum(log10(count / {PSEUDOCOUNT}D + 1)) AS gain"),
        )
    )
    log_counts = expr("log_counts + coalesce(gain, 0)")
    log_total = math.log10(total_tokens + PSEUDOCOUNT * (vocab_size + 1))
    return (
        _score_symbols(encoded, model, masses)
        .join(rare_corrections, "row", "left")
        .select(
            "doc_id",
            "trained",
            "n_tokens",
            expr("n_known + coalesce(n_rare, 0) AS n_known"),
            lit(total_tokens).cast("long").alias("train_tokens"),
            (log_counts - col("n_tokens") * log_total).alias("unigram_score"),
            (log_counts + col("log_symbols")).alias("score"),
        )
    )


def baum_welch(
    encoded: DataFrame,
    masses: np.ndarray,
    states: int,
    iterations: int,
    sequence_tokens: int,
) -> Hmm:
    """Fit an HMM to the ``symbols`` column, given the overall symbol frequencies in ``masses``.

    Each pass accumulates expected counts per partition, then sums them in Spark. The first pass
    hard-assigns each sequence to a state based on which of the most common symbols is most
    overrepresented in it; random initialization would need many passes to break symmetry.
    """
    shape = 1 + states + len(masses), states
    top_symbols = np.argsort(-masses, kind="stable")[:states]

    def add_seed_counts(counts: Hmm, symbols: np.ndarray, lengths: np.ndarray) -> None:
        sequence_ids = segment_ids(lengths)
        occurrences = [
            np.bincount(sequence_ids[symbols == symbol], minlength=len(lengths))
            for symbol in top_symbols
        ]
        state = np.argmax(np.array(occurrences).T / masses[top_symbols], axis=1)
        np.add.at(counts.initial, state, 1)
        np.add.at(
            counts.emissions.ravel(),
            symbols.astype(np.intp) * states + state[sequence_ids],
            1.0,
        )

    seed_model = _m_step(
        _sum_counts(encoded, add_seed_counts, shape, sequence_tokens), masses
    )
    sticky_transitions = (
        _INITIAL_SELF_TRANSITION_PROB * np.eye(states)
        + (1 - _INITIAL_SELF_TRANSITION_PROB) * seed_model.initial
    )
    model = seed_model._replace(transitions=sticky_transitions)
    for _ in range(iterations):
        model = _m_step(_expected_counts(encoded, model, sequence_tokens), masses)
    return model


def _expected_counts(encoded: DataFrame, model: Hmm, sequence_tokens: int) -> Hmm:
    matrix = np.vstack(model)
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(matrix)

    def accumulate(counts: Hmm, symbols: np.ndarray, lengths: np.ndarray) -> None:
        add_expected_counts(counts, Hmm.over(broadcast_model.value), symbols, lengths)

    counts = _sum_counts(encoded, accumulate, matrix.shape, sequence_tokens)
    broadcast_model.unpersist()
    return counts


def _sum_counts(
    encoded: DataFrame,
    accumulate: Callable[[Hmm, np.ndarray, np.ndarray], None],
    shape: tuple[int, int],
    sequence_tokens: int,
) -> Hmm:
    state_cols = [f"state_{state}" for state in range(shape[1])]

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = np.zeros(shape)
        for batch in split_batches(batches, "symbols", _TRAINING_BATCH_BYTES):
            symbols, lengths = _unpack_symbols(batch)
            accumulate(Hmm.over(matrix), symbols, cut(lengths, sequence_tokens)[2])
        row_indices = np.flatnonzero(matrix.any(axis=1))
        yield pa.record_batch(
            [row_indices, *matrix[row_indices].T], ["line", *state_cols]
        )

    schema = ", ".join(["line bigint", *(f"{name} double" for name in state_cols)])
    totals = (
        encoded.select("symbols")
        .mapInArrow(count_partition, schema)
        .groupBy("line")
        .sum(*state_cols)
    )
    row_indices, *columns = (column.to_numpy() for column in totals.toArrow().columns)
    matrix = np.zeros(shape)
    matrix[row_indices] = np.transpose(columns)
    return Hmm.over(matrix)


def _m_step(counts: Hmm, masses: np.ndarray) -> Hmm:
    initial = counts.initial + PSEUDOCOUNT
    transitions = counts.transitions + PSEUDOCOUNT
    emissions = counts.emissions + _EMISSION_PRIOR * masses[:, None]
    return Hmm(
        initial / initial.sum(),
        transitions / transitions.sum(axis=1, keepdims=True),
        emissions / emissions.sum(axis=0),
    )


def _tokenize_batch(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a batch's token dictionary, dictionary-encoded tokens and token count per document."""
    token_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(batch["text"].cast(pa.string()))
    )
    is_word = pc.not_equal(token_lists.flatten(), END)
    doc_indices = token_lists.value_parent_indices().filter(is_word).to_numpy()
    counts = np.bincount(doc_indices, minlength=len(batch))
    words = token_lists.flatten().filter(is_word).dictionary_encode()
    codes = np.insert(
        words.indices.to_numpy(), np.cumsum(counts), len(words.dictionary)
    )
    return pa.concat_arrays([words.dictionary, pa.array([END])]), codes, counts + 1


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, limit=_TEXT_BATCH_BYTES):
        dictionary, codes, _ = _tokenize_batch(batch)
        yield pa.record_batch({"token": dictionary, "count": np.bincount(codes)})


def _frequency_cutoff(vocabulary: DataFrame, limit: int) -> int:
    """Return the smallest count exceeded by at most ``limit`` tokens."""
    histogram = vocabulary.groupBy("count").agg(expr("count(*) AS tokens"))
    for count, num_tokens in (
        histogram.orderBy(desc("count")).limit(limit + 1).collect()
    ):
        if (limit := limit - num_tokens) < 0:
            return count
    return 0


def _token_classes(tokens: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Assign each token a class by hashing its first two and last two bytes."""
    data, offsets = flatten_strings(pc.utf8_rpad(tokens, 2))
    affix_indices = np.stack(
        [offsets[:-1], offsets[:-1] + 1, offsets[1:] - 2, offsets[1:] - 1], axis=1
    )
    return (mix64(data[affix_indices].view("<u4").ravel()) % _NUM_TOKEN_CLASSES).astype(
        _SYMBOL_DTYPE
    )


def _frequent_symbols(frequent_vocab: pa.Table) -> np.ndarray:
    symbols = _token_classes(frequent_vocab["token"])
    num_dedicated = min(
        np.count_nonzero(
            frequent_vocab["count"].to_numpy() >= _MIN_DEDICATED_SYMBOL_COUNT
        ),
        _MAX_DEDICATED_SYMBOLS,
    )
    symbols[:num_dedicated] = _NUM_TOKEN_CLASSES + np.arange(num_dedicated)
    return symbols


def _symbol_masses(frequent_vocab: pa.Table, rare_vocab: DataFrame) -> np.ndarray:
    """Sum the smoothed counts of the tokens mapped to each symbol."""

    def assign_classes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "symbol": _token_classes(batch["token"]).astype(np.int32),
                    "count": batch["count"],
                }
            )

    rare_by_symbol = rare_vocab.mapInArrow(
        assign_classes, "symbol int, count bigint"
    ).groupBy("symbol")
    rare_masses = rare_by_symbol.agg(
        expr(f"sum(count + {PSEUDOCOUNT}D) AS mass")
    ).toArrow()
    weights = frequent_vocab["count"].to_numpy() + PSEUDOCOUNT
    masses = np.bincount(
        _frequent_symbols(frequent_vocab), weights, _NUM_TOKEN_CLASSES
    ).astype(float)
    masses[rare_masses["symbol"].to_numpy()] += rare_masses["mass"].to_numpy()
    masses[:_NUM_TOKEN_CLASSES] += PSEUDOCOUNT
    return masses


def _encode(docs: DataFrame, frequent_vocab: pa.Table) -> DataFrame:
    """Encode each document as symbols, with frequent-token aggregates and its raw rare tokens."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        (frequent_vocab, _frequent_symbols(frequent_vocab))
    )

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, vocab_symbols = broadcast_vocab.value
        for batch in split_batches(batches, limit=_TEXT_BATCH_BYTES):
            dictionary, codes, lengths = _tokenize_batch(batch)
            rank = pc.index_in(dictionary, vocab["token"]).fill_null(-1).to_numpy()
            symbols = _token_classes(dictionary)
            counts = np.zeros(len(dictionary))
            symbols[rank >= 0] = vocab_symbols[rank[rank >= 0]]
            counts[rank >= 0] = vocab["count"].to_numpy()[rank[rank >= 0]]
            offsets = lengths_to_offsets(lengths)
            rare_indices = np.flatnonzero((rank < 0)[codes])
            rare_offsets = np.searchsorted(rare_indices, offsets)
            log_counts = np.log10(counts + PSEUDOCOUNT)[codes]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "trained": batch["trained"],
                    "symbols": to_binary_array(symbols[codes], offsets),
                    "n_known": lengths - np.diff(rare_offsets),
                    "log_counts": np.add.reduceat(log_counts, offsets[:-1]),
                    "rare": to_list_array(
                        dictionary.take(codes[rare_indices]), rare_offsets
                    ),
                }
            )

    return docs.mapInArrow(encode_partition, _ENCODED_SCHEMA)


def _unpack_symbols(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_strings(batch["symbols"])
    return data.view(_SYMBOL_DTYPE), np.diff(offsets) // _SYMBOL_DTYPE.itemsize


def _score_symbols(encoded: DataFrame, model: Hmm, masses: np.ndarray) -> DataFrame:
    """Compute ``log_symbols``: the log10 likelihood with emissions divided by symbol mass."""
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(
        np.vstack(model._replace(emissions=model.emissions / masses[:, None]))
    )

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "symbols", _TEXT_BATCH_BYTES):
            symbols, lengths = _unpack_symbols(batch)
            scores = log10_likelihoods(
                Hmm.over(broadcast_model.value), symbols, lengths
            )
            yield (
                batch.drop_columns("symbols")
                .append_column("n_tokens", pa.array(lengths))
                .append_column("log_symbols", pa.array(scores))
            )

    passthrough_ddl = encoded.drop("rare", "symbols").schema.toDDL()
    return encoded.drop("rare").mapInArrow(
        score_partition, f"{passthrough_ddl}, n_tokens bigint, log_symbols double"
    )

"""Document fingerprints by spot signatures (Theobald, Siddharth and Paepcke, "SpotSigs", 2008).

Running prose is full of common words, and menus and other page furniture are not. A signature is
such an *anchor* word with the chain of content words that follows it, so a fingerprint describes
the prose of a page. Everything here is built-in SQL functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    concat,
    expr,
    first,
    flatten,
    get,
    greatest,
    lit,
    lower,
    md5,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from changewake.llm.corpus import materialize_ids, select_texts, sanitize_text
from changewake.llm.linking import assign_component_ids
from changewake.operators.graph import connected_components
from changewake.operators.skew import find_hot_keys, salted_join
from changewake.session import materialize

# The most common words of English, German, French and Spanish.
ANCHORS = tuple(
    """a an and are as at be by for from in is it of on that the this to was with
    auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    con del el las los no para por se su una y""".split()
)

# This many words in a row without an anchor are not prose of a known language.
_SEGMENT_WORDS = 20
# Lets a bound that is exactly met survive floating-point rounding.
_EPSILON = 1e-9
# The screen looks at one more signature than it must for every so many that a set has.
_SIGNATURES_PER_WITNESS = 10
_BLOCKING_KEYS = ["signature", "partition"]


def spot_signatures(
    text: Column, chain_words: int = 4, anchors: Sequence[str] = ANCHORS
) -> Column:
    """The fingerprint of a text: the sorted set of the 64-bit hashes of its signatures.

    Words are lower-cased runs of letters and digits, and chains are cut short by the end of the
    text. The middle word of any 20 in a row without an anchor starts a chain as well, up to the
    first that takes in the text's last word; the 20 may reach past either end. So an edit changes
    only the signatures near it, and a text without anchors has all its shingles. A text without
    words, such as a null or empty one, has one signature made of the text itself. No fingerprint is
    empty.
    """
    text = coalesce(text, lit(""))
    links = range(chain_words)

    def at_anchors(words: Column, places: Column, content: Column) -> Column:
        # An anchor at ``place`` with ``rank`` anchors before it has the rest as content before it.
        return transform(
            places,
            lambda place, rank: xxhash64(
                get(words, place),
                *(get(content, place - rank + link) for link in links),
            ),
        )

    def between_anchors(words: Column, places: Column) -> Column:
        half = _SEGMENT_WORDS // 2
        last_start = greatest(F.size(words) - chain_words - 1, lit(0))
        middles = zip_with(
            concat(array(lit(-half)), places),
            concat(places, array(last_start + half + 1)),
            lambda before, after: when(
                after - before > _SEGMENT_WORDS,
                sequence(before + half, after - half - 1),
            ),
        )
        return transform(
            flatten(array_compact(middles)),
            lambda place: xxhash64(
                get(words, place), *(get(words, place + 1 + link) for link in links)
            ),
        )

    def of_words(words: Column) -> Column:
        content = F.filter(words, lambda word: ~word.isin(*anchors))
        places = transform(words, lambda word, place: when(word.isin(*anchors), place))
        spots = _evaluate_once(
            array_compact(places),
            lambda places: concat(
                _evaluate_once(
                    content, lambda content: at_anchors(words, places, content)
                ),
                between_anchors(words, places),
            ),
        )
        return when(F.size(words) == 0, array(xxhash64(text))).otherwise(spots)

    words = regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}\p{M}]+"), 0)
    return sort_array(array_distinct(_evaluate_once(words, of_words)))


def jaccard(left: Column, right: Column) -> Column:
    """The share of the signatures of two fingerprints that both have."""
    return _evaluate_once(
        F.size(array_intersect(left, right)),
        lambda common: common / (F.size(left) + F.size(right) - common),
    )


def fingerprint_documents(docs: DataFrame, chain_words: int = 4) -> DataFrame:
    """Each row's ``doc_id`` and its `spot_signatures`; rows without an id are left out."""
    signatures = spot_signatures(col("text"), chain_words)
    return select_texts(docs).select("doc_id", signatures.alias("signatures"))


def compare_texts(
    rows: DataFrame, others: Sequence[str], chain_words: int = 4
) -> DataFrame:
    """Hold each row's ``text`` against its text columns ``others``, such as later revisions.

    Adds the text's ``signatures``, and for each other column ``<name>_signatures`` and their
    `jaccard` with the text's as ``near_<name>``. Earlier columns of those names are replaced. Null
    texts count as empty, and every row is kept.
    """
    sources = {"signatures": "text"} | {f"{name}_signatures": name for name in others}
    return rows.withColumns(
        {
            made: spot_signatures(sanitize_text(name), chain_words)
            for made, name in sources.items()
        }
    ).withColumns(
        {
            f"near_{name}": jaccard(col("signatures"), col(f"{name}_signatures"))
            for name in others
        }
    )


def spotsig_groups(
    docs: DataFrame, min_similarity: float = 0.8, chain_words: int = 2
) -> DataFrame:
    """Each row's ``doc_id`` and ``component_id``, the least id that links lead to from it.

    Documents link if their fingerprints have a `jaccard` of ``min_similarity``, and no link is
    missed. Null and empty texts link to each other. Rows without an id are left out, and a repeated
    row is returned as often as it came. Chains skip anchors, so they are short by default: longer
    ones span so much text that scattered edits part copies whose five-word shingles are similar.

    A screen first rules out the sets that share too little with all others together; the rest of
    their signatures is never shuffled. The other sets are compared only within a *cell*: a rare
    signature and a partition of set lengths. Even a cell of very many near copies is not compared
    pair by pair. Its sets are first held against one central set, and after that only those outside
    its largest group against the others.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("The similarity must be above 0 and at most 1")
    digest = unhex(md5(col("signatures").cast("string")))
    names = {"digest": digest, "node": monotonically_increasing_id()}
    prints = materialize(fingerprint_documents(docs, chain_words).withColumns(names))
    distinct = materialize(_deduplicate_sets(prints, min_similarity))
    promising = materialize_ids(_prefilter_sets(distinct, min_similarity), "node")
    sets = materialize(
        prints.select("node", "signatures").join(promising, "node", "left_semi")
    )
    entries = materialize(_build_prefix_index(sets, min_similarity))
    hot = find_hot_keys(entries, "signature")

    def links(chosen: DataFrame, others: DataFrame) -> DataFrame:
        pairs = materialize(
            _generate_candidate_pairs(chosen, others, min_similarity, hot)
        )
        return materialize(_filter_similar_pairs(pairs, sets, min_similarity))

    alone = entries.withColumn("component", col("node"))
    centre = min_by(struct("*"), struct(~col("is_home"), "unshared", "node"))
    near_centre = links(
        alone.groupBy(_BLOCKING_KEYS).agg(centre.alias("it")).select("it.*"), alone
    )

    grouped = materialize(
        entries.join(connected_components(near_centre), "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    largest = (
        grouped.groupBy(*_BLOCKING_KEYS, "component")
        .count()
        .groupBy(_BLOCKING_KEYS)
        .agg(expr("max_by(component, struct(count, component)) AS component"))
    )
    outsiders = salted_join(
        grouped, largest, [*_BLOCKING_KEYS, "component"], ["node"], "left_anti", hot
    )
    labels = assign_component_ids(
        distinct, near_centre.union(links(outsiders, grouped))
    ).drop("node")
    return salted_join(prints, labels, ["digest"], ["doc_id"]).select(
        "doc_id", "component_id"
    )


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once; written into a lambda, it would be computed for every element."""
    return transform(array(value), use)[0]


def _min_overlap(similarity: float) -> str:
    """How many signatures a set of ``size`` has in common, at least, with any similar set."""
    return f"ceil({similarity * (1 - _EPSILON)}D * size)"


def _witness_count(size: str) -> str:
    return f"({size} DIV {_SIGNATURES_PER_WITNESS} + 1)"


def _deduplicate_sets(prints: DataFrame, similarity: float) -> DataFrame:
    """One ``node`` for all copies of a set, with its ``lowest`` signatures for `_screen`.

    These are as many as a similar set may lack, and the set's witnesses more.
    """
    screened = f"size - {_min_overlap(similarity)} + {_witness_count('size')}"
    return (
        prints.withColumn("size", F.size("signatures"))
        .withColumn("lowest", expr(f"slice(signatures, 1, int({screened}))"))
        .groupBy("digest", "size")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.min("node").alias("node"),
            first("lowest").alias("lowest"),
        )
    )


def _prefilter_sets(distinct: DataFrame, similarity: float) -> DataFrame:
    """Each ``node`` with enough ``lowest`` signatures that are among those of other sets too.

    The lowest common signatures of two similar sets are among the ``lowest`` of both, up to the
    witnesses of the smaller set. So no set that has a link fails the screen.
    """
    unshared = (
        distinct.selectExpr("node", "explode(lowest) AS signature")
        .groupBy("signature")
        .agg(expr("count(*) AS holders"), F.min("node").alias("node"))
        .filter("holders = 1")
        .groupBy("node")
        .count()
    )
    spare = f"size(lowest) - {_witness_count(_min_overlap(similarity))}"
    return (
        distinct.selectExpr("node", f"{spare} AS spare")
        .join(unshared, "node", "left")
        .filter("coalesce(count, 0) <= spare")
    )


def _build_prefix_index(sets: DataFrame, similarity: float) -> DataFrame:
    """The cells of each set, with the ``remaining`` signatures from that one on, rarest first.

    Two similar sets must share one of the rarest few signatures of each. Their lengths differ by
    less than a partition's width, so a set is at home in one partition and a guest in the next.
    """
    postings = sets.selectExpr(
        "node", "size(signatures) AS size", "explode(signatures) AS signature"
    )
    holders = postings.groupBy("signature").count().filter("count > 1")
    width = math.log(1 / similarity) + 1e-6
    return (
        salted_join(postings, holders, ["signature"], ["node"])
        .groupBy("node", "size")
        .agg(
            expr(
                "sort_array(collect_list(struct(count, signature))).signature AS shared"
            )
        )
        .selectExpr(
            "node",
            "size",
            "size(shared) AS n_shared",
            "posexplode(shared) AS (rank, signature)",
        )
        .selectExpr("*", "size - n_shared AS unshared", "n_shared - rank AS remaining")
        .drop("n_shared", "rank")
        .filter(f"remaining >= {similarity - _EPSILON}D * size")
        .selectExpr("*", "explode(array(true, false)) AS is_home")
        .selectExpr("*", f"floor(ln(size) / {width}D) + if(is_home, 0, 1) AS partition")
    )


def _generate_candidate_pairs(
    chosen: DataFrame, others: DataFrame, similarity: float, hot: Sequence[int]
) -> DataFrame:
    """The unlinked pairs of a cell that have enough signatures from there on to be similar."""
    chosen = chosen.select(*_BLOCKING_KEYS, struct("*").alias("chosen"))
    needed = f"{similarity / (1 + similarity) - _EPSILON}D * (size + chosen.size)"
    return (
        salted_join(others, chosen, _BLOCKING_KEYS, ["node"], hot=hot)
        .filter("component != chosen.component AND (is_home OR chosen.is_home)")
        .filter(f"least(remaining, chosen.remaining) >= {needed}")
        .selectExpr(
            "least(node, chosen.node) AS source",
            "greatest(node, chosen.node) AS target",
        )
        .distinct()
    )


def _filter_similar_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: float
) -> DataFrame:
    compared = pairs
    for end, other_end in (("source", "target"), ("target", "source")):
        lookup = sets.selectExpr(f"node AS {end}", f"signatures AS of_{end}")
        compared = salted_join(
            compared, lookup, [end], [other_end], hot=find_hot_keys(pairs, end)
        )
    is_similar = jaccard(col("of_source"), col("of_target")) >= similarity
    return compared.filter(is_similar).select("source", "target")

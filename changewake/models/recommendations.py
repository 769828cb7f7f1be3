"""Product suggestions from shared tastes.

The most popular products each seed a taste. Tastes spread from products to their users and back a
few times, and each product ends up in the taste that reaches it most strongly. A user is offered
the products that are most typical of the tastes they have shown.

Every step is a join and an aggregation on the distinct user-product pairs. Products are never
paired with each other, nor users with the whole catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr

from changewake.functions.text import is_in, quoted
from changewake.models.periods import Forecast, Horizon
from changewake.operators.ordered import range_bucket_expr, with_row_number
from changewake.operators.ranking import top_k_per_group
from changewake.operators.shaping import union_by_name
from changewake.operators.skew import find_hot_keys, salted_join
from changewake.session import run_concurrently, materialize

INTERACTION_TYPES = ("click", "add_to_cart", "purchase")
NUM_CLUSTERS = 16
NUM_ITERATIONS = 2

# Every product and user also belongs to this catch-all taste, which ranks by popularity alone.
_ANY_CLUSTER = -1
_PAGE_SIZE = 16


def recommend_products(
    events: DataFrame,
    horizon: Horizon,
    k: int = 10,
    tastes: int = NUM_CLUSTERS,
    passes: int = NUM_ITERATIONS,
) -> Forecast:
    """``k`` products new to each user, tested on the predicted month against plain popularity."""
    known, later = run_concurrently(
        events.sparkSession,
        lambda: materialize(get_interactions(horizon.past(events))),
        lambda: materialize(get_interactions(horizon.future(events))),
    )
    products = materialize(cluster_products(known, tastes, passes))
    candidates = materialize(_generate_candidates(known, products, k))

    def best_by(*order: Column) -> DataFrame:
        ranked = top_k_per_group(
            candidates, ["user_id"], [*order, "product_id"], k, "place"
        )
        return ranked.selectExpr("user_id", "place AS suggestion_rank", "product_id")

    suggestions = materialize(best_by(desc("score"), desc("users")))
    hits, popularity_hits = run_concurrently(
        events.sparkSession,
        suggestions.join(later, later.columns, "left_semi").count,
        best_by(desc("users")).join(later, later.columns, "left_semi").count,
    )
    return Forecast(suggestions, {"hits": hits, "popularity_hits": popularity_hits})


def get_interactions(events: DataFrame) -> DataFrame:
    """The distinct pairs of a user and a product that they clicked, carted or bought."""
    touched = events.filter(
        f"{is_in('event_type', INTERACTION_TYPES)} AND product_id != ''"
    )
    return touched.select("user_id", "product_id").distinct()


def cluster_products(
    pairs: DataFrame, tastes: int = NUM_CLUSTERS, passes: int = NUM_ITERATIONS
) -> DataFrame:
    """Each product's number of ``users`` and its ``taste``; null if no taste reaches it."""
    popularity = pairs.groupBy("product_id").agg(expr("count(*) AS users"))
    seeds, hot_users, hot_products = run_concurrently(
        pairs.sparkSession,
        popularity.orderBy(desc("users"), "product_id").limit(tastes).collect,
        lambda: find_hot_keys(pairs, "user_id"),
        lambda: find_hot_keys(pairs, "product_id"),
    )
    if not seeds:
        return popularity.selectExpr("*", "cast(NULL AS int) AS taste")

    axes = [f"taste_{number}" for number in range(len(seeds))]
    total = f"({' + '.join(axes)})"
    summed = [expr(f"sum({axis}) AS {axis}") for axis in axes]
    flavoured = pairs.selectExpr(
        "user_id",
        *(
            f"double(product_id = {quoted(s.product_id)}) AS {axis}"
            for s, axis in zip(seeds, axes)
        ),
    )
    for _ in range(passes):
        # Someone who touches everything, such as a shared guest account, says little about taste.
        user_mixes = (
            flavoured.groupBy("user_id")
            .agg(expr("count(*) AS products"), *summed)
            .selectExpr(
                "user_id",
                *(f"try_divide({a}, {total} * sqrt(products)) AS {a}" for a in axes),
            )
        )
        reached = materialize(
            salted_join(pairs, user_mixes, ["user_id"], ["product_id"], hot=hot_users)
            .groupBy("product_id")
            .agg(expr("count(*) AS users"), *summed)
        )
        # All tastes get the same overall strength, or the largest would swallow the others.
        strengths = reached.agg(*summed).first()
        product_mixes = reached.selectExpr(
            "product_id", "users", *(f"{a} / {strengths[a]}D AS {a}" for a in axes)
        ).selectExpr(
            "product_id", "users", *(f"try_divide({a}, {total}) AS {a}" for a in axes)
        )
        flavoured = salted_join(
            pairs, product_mixes, ["product_id"], ["user_id"], hot=hot_products
        )

    mix = f"array({', '.join(f'float({axis})' for axis in axes)})"
    return product_mixes.selectExpr("product_id", "users", f"{mix} AS mix").selectExpr(
        "product_id", "users", "int(array_position(mix, array_max(mix)) - 1) AS taste"
    )


def _generate_candidates(known: DataFrame, products: DataFrame, k: int) -> DataFrame:
    """Scored products new to each user, among which their ``k`` best are certain to be.

    Within a taste the order is the same for everyone. So for a user who already has ``n`` of its
    products, nothing below place ``n + k`` can make their list.
    """
    in_tastes = products.selectExpr(
        "product_id",
        "users",
        f"explode(array_compact(array(taste, {_ANY_CLUSTER}))) AS taste",
    )
    # The long tail is equally popular, so it is cut further by ranges of product ids.
    stretch = f"struct(-users AS rarity, {range_bucket_expr(products, 'product_id')} AS id_range)"
    charts = with_row_number(
        in_tastes, ["taste"], ["product_id"], stretch, "place"
    ).selectExpr(
        "product_id",
        "users",
        "place",
        f"struct(taste, (place - 1) div {_PAGE_SIZE} AS n) AS page",
    )
    # One row per taste, so this is safe to broadcast.
    audiences = in_tastes.groupBy("taste").agg(expr("sum(users) AS audience"))
    browsed = (
        salted_join(known, in_tastes, ["product_id"], ["user_id"])
        .groupBy("user_id", "taste")
        .agg(expr("count(*) AS owned"))
        .join(broadcast(audiences), "taste")
        .selectExpr(
            "*", f"explode(sequence(0L, (owned + {k} - 1) div {_PAGE_SIZE})) AS n"
        )
        .selectExpr("*", "struct(taste, n) AS page")
    )
    offered = (
        salted_join(browsed, charts, ["page"], ["user_id"])
        .filter(f"place <= owned + {k}")
        .selectExpr(
            "user_id",
            "product_id",
            "users",
            f"if(taste = {_ANY_CLUSTER}, 0, owned * users / audience) AS score",
        )
    )
    return (
        union_by_name([offered, known.selectExpr("*", "true AS is_known")])
        .groupBy("user_id", "product_id")
        .agg(*(F.max(name).alias(name) for name in ("users", "score", "is_known")))
        .filter("is_known IS NULL")
        .drop("is_known")
    )

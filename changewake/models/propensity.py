"""Churn and purchase propensity models for the coming month.

Both models are trained on the previous month, with features from activity before it and labels from
activity during it. Features are time-decayed, so they are comparable whether the history covers one
month or twelve.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from changewake.functions.times import date_literal
from changewake.models.periods import Forecast, Horizon
from changewake.session import cached, materialize

# Aggregated over each user's active days; ``age`` is the number of days before the target month.
FEATURES = {
    "absence": "ln(min(age))",
    "visits_lately": "log1p(sum(exp(-age / 7)))",
    "visits": "log1p(sum(exp(-age / 28)))",
    "volume": "log1p(sum(events * exp(-age / 28)))",
    "carting": "log1p(sum(cart_adds * exp(-age / 28)))",
    "buying": "log1p(sum(purchases * exp(-age / 28)))",
}

# The features are highly correlated, so L2 regularization stabilizes the weights on small datasets.
_REG_PARAM = 0.1
_PROBABILITY_DIGITS = 4


def predict_churn(events: DataFrame, horizon: Horizon) -> Forecast:
    """Return each existing user's probability of no events in the target month, and the outcome."""
    return _build_forecast(
        events, horizon, "future_purchases IS NULL", "churn_probability", "churned"
    )


def predict_purchase(events: DataFrame, horizon: Horizon) -> Forecast:
    """Return each existing user's probability of a purchase in the target month, and the outcome."""
    outcome_expr = "coalesce(future_purchases > 0, false)"
    return _build_forecast(
        events, horizon, outcome_expr, "purchase_probability", "purchased"
    )


def evaluate_predictions(scored: DataFrame) -> dict[str, float | None]:
    """Compute the ROC AUC and Brier score of ``probability`` against ``outcome``.

    Probabilities are rounded, so their histogram has a bounded size and gives both metrics exactly.
    """
    histogram = scored.groupBy(F.round("probability", _PROBABILITY_DIGITS)).agg(
        expr("count_if(outcome)"), expr("count_if(NOT outcome)")
    )
    positives = negatives = 0
    concordant_pairs = squared_error = 0.0
    for probability, bin_positives, bin_negatives in sorted(histogram.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        squared_error += (
            bin_positives * (1 - probability) ** 2 + bin_negatives * probability**2
        )
        positives += bin_positives
        negatives += bin_negatives
    num_users = positives + negatives
    num_pairs = positives * negatives
    return {
        "users": num_users,
        "positives": positives,
        "area_under_roc": concordant_pairs / num_pairs if num_pairs else None,
        "brier_score": squared_error / num_users if num_users else None,
    }


def _build_forecast(
    events: DataFrame,
    horizon: Horizon,
    outcome_expr: str,
    probability_column: str,
    outcome_column: str,
) -> Forecast:
    user_days = materialize(
        horizon.past_and_future(events)
        .groupBy("user_id", "event_date")
        .agg(
            expr("count(*) AS events"),
            expr("count_if(event_type = 'add_to_cart') AS cart_adds"),
            expr("count_if(event_type = 'purchase') AS purchases"),
        )
    )
    probability_expr = _fit_logistic_regression(
        _build_labeled_examples(
            horizon.past(user_days), horizon.one_month_earlier(), outcome_expr
        )
    )
    scored = materialize(
        _build_labeled_examples(user_days, horizon, outcome_expr).selectExpr(
            "user_id",
            f"round({probability_expr}, {_PROBABILITY_DIGITS}) AS probability",
            "outcome",
        )
    )
    predictions = scored.toDF("user_id", probability_column, outcome_column)
    return Forecast(predictions, evaluate_predictions(scored))


def _build_labeled_examples(
    user_days: DataFrame, horizon: Horizon, outcome_expr: str
) -> DataFrame:
    features = (
        horizon.past(user_days)
        .selectExpr("*", f"datediff({date_literal(horizon.month)}, event_date) AS age")
        .groupBy("user_id")
        .agg(*(expr(f"{formula} AS {name}") for name, formula in FEATURES.items()))
    )
    outcomes = (
        horizon.future(user_days)
        .groupBy("user_id")
        .agg(expr("sum(purchases) AS future_purchases"))
    )
    return features.join(outcomes, "user_id", "left").selectExpr(
        "user_id", *FEATURES, f"{outcome_expr} AS outcome"
    )


def _fit_logistic_regression(examples: DataFrame) -> str:
    """Fit a logistic regression and return it as a SQL expression over the features.

    Falls back to the smoothed base rate unless both classes are present.
    """
    with cached(examples.selectExpr(*FEATURES, "double(outcome) AS label")) as train_df:
        num_users, positives = train_df.selectExpr(
            "count(*)", "count_if(label = 1)"
        ).first()
        if positives in (0, num_users):
            return f"{(positives + 1) / (num_users + 2)}D"
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        model = LogisticRegression(regParam=_REG_PARAM).fit(
            assembler.transform(train_df)
        )
    terms = (
        f"{weight}D * {name}"
        for name, weight in zip(FEATURES, model.coefficients.toArray())
    )
    return f"1 / (1 + exp(-({model.intercept}D + {' + '.join(terms)})))"

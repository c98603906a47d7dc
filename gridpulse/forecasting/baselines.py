"""Naive baseline forecasts for benchmarking fitted models."""

from pyspark.sql import DataFrame

from gridpulse.operators.evaluation import MULTI_STEP, ONE_STEP, score


def naive_forecasts(series: DataFrame, period: int = 24) -> DataFrame:
    """Return three forecasts per square: training mean, seasonal naive (last period repeated) and previous actual."""
    stack_sql = f"""
        stack(3,
          'training_mean', '{MULTI_STEP}',
          array_repeat(aggregate(train, 0D, (total, value) -> total + value) / n_train, int(n_test)),
          'last_day', '{MULTI_STEP}',
          slice(flatten(array_repeat(slice(train, -{period}, {period}), int(n_test div {period}) + 1)), 1, int(n_test)),
          'previous_value', '{ONE_STEP}',
          slice(concat(train, test), int(n_train), int(n_test))
        ) AS (model_name, protocol, predictions)"""
    return series.filter(f"n_train >= {period} AND n_test > 0").selectExpr(
        "square_id", "test", "test_hours", stack_sql
    )


def baseline_scores(series: DataFrame) -> DataFrame:
    """Compute the error metrics of the naive forecasts for each square."""
    scores = score(naive_forecasts(series), by=["square_id", "model_name", "protocol"])
    return scores.withColumnRenamed("n_pairs", "n_test")

"""Streaming monitoring jobs for readings: anomaly alerts and forecast errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.functions.statistics import fence_side
from gridpulse.operators import evaluation
from gridpulse.operators.anomalies import ALERT_COLUMNS, iqr_fences
from gridpulse.operators.resample import hourly_means, hourly_means_from_sums
from gridpulse.operators.splits import OPEN_ENDED_SPLIT, TrainTestSplit
from gridpulse.sources.versioned import square_bucket
from gridpulse.streaming.job import N_BUCKETS, StreamJob
from gridpulse.streaming.traffic import HOURLY_SUMS_SCHEMA, merge_hourly_sums


class AnomalyAlerts(StreamJob):
    """Flag hourly means outside the square's IQR fences, from the start of the test period onward.

    The fences are fitted on the training split of ``history`` when the job is first initialized and are never updated.
    Alerts are recomputed for every day a batch affects, which retracts those invalidated by late-arriving rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame,
        split: TrainTestSplit = OPEN_ENDED_SPLIT,
    ):
        super().__init__(spark, folder)
        self.split = split
        point_fields = "hour_ts timestamp_ntz, mean_traffic double"
        fence_fields = "lower_fence double, upper_fence double"
        self.fences = self.table("fences", f"square_id bigint, {fence_fields}")
        self.hours = self.table("hours", HOURLY_SUMS_SCHEMA, "hour_ts")
        self.alerts = self.table(
            "alerts",
            f"square_id bigint, {point_fields}, {fence_fields}, side string",
            "hour_ts",
        )
        if not self.fences.exists():
            self.fences.replace(
                iqr_fences(hourly_means(history.filter(split.is_train("ts"))))
            )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if days := merge_hourly_sums(
            self.hours, batch.filter(~self.split.is_train("ts")), batch_id
        ):
            means_with_fences = hourly_means_from_sums(self.hours.read(days)).join(
                self.fences.read(), "square_id"
            )
            alerts = means_with_fences.withColumn(
                "side", fence_side("mean_traffic")
            ).filter("side IS NOT NULL")
            self.alerts.replace(alerts.select(*ALERT_COLUMNS), days, batch_id)

    def read(self) -> DataFrame:
        return self.alerts.read()


class ForecastErrors(StreamJob):
    """Track the daily error of each model's latest ``runs`` as actual readings arrive.

    Predictions are matched to actuals by position, so one late hour shifts all later pairs for its square. Hourly sums
    and runs are therefore bucketed by square. Each batch rescores only the affected buckets, and the citywide table
    aggregates the per-bucket error sums. The runs are stored when the job is first initialized and are never updated.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        runs: DataFrame,
        split: TrainTestSplit = OPEN_ENDED_SPLIT,
        n_buckets: int = N_BUCKETS,
    ):
        super().__init__(spark, folder)
        self.split = split
        self.bucket = square_bucket(n_buckets).cast("string").alias("bucket")
        model_fields = "model_name string, protocol string"
        run_fields = f"run_id bigint, square_id bigint, {model_fields}"
        daily_fields = f"{model_fields}, reading_date date, n_pairs bigint"
        self.runs = self.table(
            "runs", f"{run_fields}, predictions array<double>", n_buckets=n_buckets
        )
        self.hours = self.table("hours", HOURLY_SUMS_SCHEMA, n_buckets=n_buckets)
        self.sums = self.table(
            "bucket_errors",
            f"bucket string, {daily_fields}, absolute double, squared double",
        )
        self.scores = self.table("scores", f"{daily_fields}, mae double, rmse double")
        if not self.runs.exists():
            self.runs.replace(evaluation.get_latest_runs(runs))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not (
            buckets := merge_hourly_sums(
                self.hours, batch.filter(~self.split.is_train("ts")), batch_id
            )
        ):
            return
        actuals = evaluation.collect_actuals(
            hourly_means_from_sums(self.hours.read(buckets)), self.split
        )
        updated_sums = (
            evaluation.daily_error_sums(
                evaluation.join_runs_with_actuals(self.runs.read(buckets), actuals)
            )
            .groupBy(self.bucket, "model_name", "protocol", "reading_date")
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("n_pairs", "absolute", "squared")
                ]
            )
        )
        unchanged_sums = self.sums.read().filter(~F.col("bucket").isin(buckets))
        self.sums.replace(unchanged_sums.unionByName(updated_sums), batch_id=batch_id)

        n_pairs = F.sum("n_pairs")
        scores = (
            self.sums.read()
            .groupBy("model_name", "protocol", "reading_date")
            .agg(
                n_pairs.alias("n_pairs"),
                (F.sum("absolute") / n_pairs).alias("mae"),
                F.sqrt(F.sum("squared") / n_pairs).alias("rmse"),
            )
        )
        self.scores.replace(scores, batch_id=batch_id)

    def read(self) -> DataFrame:
        return self.scores.read()

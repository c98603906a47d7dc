"""The input tables and their declared schemas."""

from pyspark.sql import Column, DataFrame, SparkSession

from gridpulse.functions.values import as_column

SCHEMAS = {
    "readings": "square_id bigint, ts timestamp_ntz, traffic float",
    "landing_files": "file_id bigint, file_name string, header_line string, landed_at timestamp_ntz",
    "landing_lines": "line_id bigint, file_id bigint, line_text string",
    "text_feed": "row_id bigint, batch_date date, time_text string, cell_id bigint, countrycode int, internet double",
    "epoch_feed": "row_id bigint, batch_date date, square_id bigint, epoch_ms bigint, internet_traffic double",
    "watch_squares": "square_id bigint, square_name string",
    "forecast_runs": (
        "run_id bigint, square_id bigint, model_name string, protocol string, predictions array<double>, "
        "train_seconds double, infer_seconds double"
    ),
    "lag_models": "square_id bigint, intercept double, lag_weights array<double>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def as_readings(
    df: DataFrame,
    square_col: Column | str,
    ts_col: Column | str,
    traffic_col: Column | str,
) -> DataFrame:
    """Select and cast the given columns to the readings schema that the operators expect."""
    return df.select(
        as_column(square_col).cast("bigint").alias("square_id"),
        as_column(ts_col).cast("timestamp_ntz").alias("ts"),
        as_column(traffic_col).cast("float").alias("traffic"),
    )

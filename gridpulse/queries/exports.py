"""Exports of the fact table, the square ranking and a sample. Each query reads its result from the written data."""

from pyspark.sql import DataFrame, SparkSession

from gridpulse.operators.quality import daily_audit
from gridpulse.operators.sampling import exact_sample
from gridpulse.operators.totals import rank_squares
from gridpulse.queries import inputs
from gridpulse.queries.inputs import FACTS_CTE, TOTALS_CTE
from gridpulse.session import make_scratch_path
from gridpulse.sources.csv_export import write_csv
from gridpulse.sources.fact_table import read_facts, write_facts, write_parquet


def write_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings partitioned by date, and return the written table's control totals to verify completeness."""
    path = make_scratch_path(spark, "facts")
    write_facts(inputs.load_readings(spark, data_dir), path)
    return daily_audit(read_facts(spark, path))


WRITE_FACT_TABLE_SQL = f"""
WITH {FACTS_CTE}
SELECT ts::DATE AS reading_date, count(*) AS n_rows, count(DISTINCT square_id) AS n_squares,
       count(*) - count(traffic) AS n_missing, coalesce(sum(traffic), 0) AS total,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM facts GROUP BY ALL"""


def export_totals_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ranking of all squares as CSV, busiest first."""
    ranking = rank_squares(inputs.totals(spark, data_dir).select("square_id", "total"))
    return write_csv(ranking, make_scratch_path(spark, "totals"))


EXPORT_TOTALS_CSV_SQL = f"WITH {TOTALS_CTE} SELECT * FROM ranking"


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a reproducible 1% sample for quick experiments."""
    return write_parquet(
        exact_sample(inputs.load_readings(spark, data_dir)),
        make_scratch_path(spark, "sample"),
    )

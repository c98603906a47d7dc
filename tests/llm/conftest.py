import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridpulse.llm.tables import SCHEMAS
from tests.compare import assert_same_table
from tests.llm import made_up

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = """
    row_key noted_key heavy_key lane n_lanes n_rows row identity row_hash fingerprint key root first chunk digest place
    variant recipe line line_no line_hash site kind start end value owner repository verdict pieces piece shard run
    width block segment restart turns rendered x term odd.name
""".split()


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents DataFrame from tuples, which may omit trailing columns."""
    return lambda rows: spark.createDataFrame(
        made_up.make_arrow_table("documents", rows), SCHEMAS["documents"]
    )


@pytest.fixture(scope="session")
def cluttered():
    """Add columns with conflicting names, plus any extra columns given, all set to ``"mine"``."""

    def add_conflicting_columns(df, *extra_columns):
        return df.select(
            "*",
            *[
                F.lit("mine").alias(n)
                for n in (*CONFLICTING_COLUMN_NAMES, *extra_columns)
                if n not in df.columns
            ],
        )

    return add_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(documents, cluttered):
    return cluttered(documents(made_up.make_edge_case_documents()))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return made_up.write_corpus(
        tmp_path_factory.mktemp("odd"), documents=made_up.make_edge_case_documents()
    )


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def assert_matches_sql():
    def compare(df, sql, data_dir):
        with duckdb.connect() as conn:
            conn.execute(
                f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
            )
            assert_same_table(df.toArrow(), pa.table(conn.sql(sql)))

    return compare

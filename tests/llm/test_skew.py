"""Tests that hot keys do not skew shuffle partitions. All documents, credentials and chat turns are synthetic."""

import pytest

from gridpulse.llm.chat import turns_to_events, format_chats
from gridpulse.llm.exact_dedup import exact_duplicates
from gridpulse.llm.line_dedup import remove_boilerplate
from gridpulse.llm.secret_scan import scan_secrets
from gridpulse.llm.simhash import near_duplicates

N_ROWS, N_PARTITIONS = 24_000, 16

# Half of the rows share a hot key, while a balanced partition holds 1/16 of a shuffle.
# Shuffles of at most TELLING_BYTES are too small to measure skew reliably.
LARGEST_SHARE, TELLING_BYTES = 0.2, 150_000


@pytest.fixture
def largest_share(spark, settings, monkeypatch):
    """Return a function that runs an operator and reports the largest fraction of a shuffle's bytes in one partition."""
    settings("spark.sql.shuffle.partitions", N_PARTITIONS)
    df_class = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )

    def measure_skew(operator, input_df):
        operator(input_df).checkpoint()
        shuffles = [
            sizes
            for df in checkpointed_dfs
            for sizes in get_partition_sizes(df)
            if sum(sizes) > TELLING_BYTES
        ]
        return max(max(sizes) / sum(sizes) for sizes in shuffles)

    return measure_skew


def get_partition_sizes(df):
    plan = df._jdf.queryExecution().executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        stages = plan.context().stageCache().valuesIterator()
        while stages.hasNext():
            stage = stages.next()
            if (
                stage.nodeName() == "ShuffleQueryStage"
                and stage.isMaterialized()
                and stage.mapStats().isDefined()
            ):
                yield list(stage.mapStats().get().bytesByPartitionId())


def make_skewed_documents(spark, hot_text_expr, other_text_expr):
    """Build documents where half of the rows share one source. Text arguments are SQL expressions over ``id``."""
    return spark.range(N_ROWS, numPartitions=4).selectExpr(
        "id AS doc_id",
        f"if(id % 2 = 0, {hot_text_expr}, {other_text_expr}) AS text",
        "if(id % 2 = 0, 'hot', string(id % 101)) AS source",
    )


@pytest.mark.parametrize(
    "other_footer",
    ["md5(string(id))", "'a footer'"],
    ids=["on one site", "on all sites"],
)
def test_frequent_line_does_not_skew_shuffles(spark, largest_share, other_footer):
    near_threshold_expr = "if(id < 20, 'on ten sites', md5(string(-id)))"
    docs = make_skewed_documents(
        spark,
        "'a footer\\na footer'",
        f"concat({near_threshold_expr}, '\\n', {other_footer})",
    )
    assert largest_share(remove_boilerplate, docs) < LARGEST_SHARE


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates, scan_secrets])
def test_large_duplicate_group_does_not_skew_shuffles(spark, largest_share, operator):
    docs = make_skewed_documents(
        spark, "'token = m4de-up-v4lue'", "concat('token = ', md5(string(id)))"
    )
    assert largest_share(operator, docs) < LARGEST_SHARE


@pytest.mark.parametrize(
    "turn", ["id", "0L", "bigint(NULL)"], ids=["many turns", "one turn", "null turns"]
)
def test_large_conversation_does_not_skew_shuffles(spark, largest_share, turn):
    turns = spark.range(10 * N_ROWS, numPartitions=4).selectExpr(
        "if(id % 2 = 0, 0, id) AS conv_id",
        f"{turn} AS turn",
        "'user' AS role",
        "md5(string(id)) AS text",
    )
    assert largest_share(format_chats, turns_to_events(turns)) < LARGEST_SHARE

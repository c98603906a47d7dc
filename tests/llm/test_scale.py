"""Tests shared by all corpus operators: empty inputs, batch size limits and physical plan checks."""

import operator
import os
import re
import subprocess
import sys
from itertools import accumulate
from pathlib import Path
from textwrap import dedent

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridpulse.llm import batches, chat, queries
from gridpulse.llm.columns import prefix_scan
from gridpulse.llm.secret_scan import redact_secrets
from gridpulse.llm.tables import read_table
from tests.compare import get_executed_plan, collect_sorted_rows
from tests.llm import made_up

EXPECTED_SCHEMAS = {
    queries.byte_bpe_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.simhash_near_dedup: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.language_id: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.exact_dedup: "doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string",
    queries.secret_scan: "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string",
    queries.line_dedup: "doc_id:bigint,text:string,n_removed:bigint",
    queries.approximate_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    queries.best_fit_packing: (
        "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint"
    ),
    queries.quality_classifier: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
}


def formatted_chats(spark, data_dir):
    return chat.format_chats(
        chat.turns_to_events(read_table(spark, data_dir, "conversations"))
    )


def redacted_documents(spark, data_dir):
    return redact_secrets(read_table(spark, data_dir, "documents"))


@pytest.mark.parametrize("query", [*EXPECTED_SCHEMAS, formatted_chats])
def test_empty_input_returns_no_rows_with_expected_schema(spark, tmp_path, query):
    result = query(spark, made_up.write_corpus(tmp_path))
    assert result.collect() == [] and result.schema.simpleString().startswith(
        f"struct<{EXPECTED_SCHEMAS.get(query, 'conv_id')}"
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_dedup,
        queries.secret_scan,
        queries.line_dedup,
        formatted_chats,
        redacted_documents,
    ],
)
def test_native_operator_plans_have_no_python_udfs_or_cross_joins(
    spark, sample_dir, monkeypatch, query
):
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_executed_plan(df)) or original_checkpoint(df),
    )
    plans.append(get_executed_plan(query(spark, sample_dir)))
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin", "".join(plans)
    )


def test_single_file_is_repartitioned_without_losing_rows(spark, odd_dir, monkeypatch):
    expected = collect_sorted_rows(read_table(spark, odd_dir, "documents"))
    monkeypatch.setattr("gridpulse.llm.tables.LONE_FILE_BYTES", range(1, 1 << 30))
    repartitioned_df = read_table(spark, odd_dir, "documents")
    assert (
        collect_sorted_rows(repartitioned_df) == expected
        and repartitioned_df.select(F.spark_partition_id()).distinct().count() > 1
    )


def test_models_run_on_workers_that_cannot_import_the_package(tmp_path):
    folder = made_up.write_corpus(tmp_path, documents=[(1, "Two words", "aa")])
    script = f"""
        import sys
        sys.path.insert(0, {str(Path(queries.__file__).parents[2])!r})
        from gridpulse.llm import queries
        from gridpulse.session import build_session
        spark = build_session("local[1]", {{"spark.sql.shuffle.partitions": "1"}})
        for query in (queries.byte_bpe_round_trip, queries.language_id, queries.best_fit_packing):
            assert len(query(spark, {folder!r}).collect()) == 1
    """
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(
        [sys.executable, "-c", dedent(script)],
        cwd=tmp_path,
        env=environment,
        check=True,
        timeout=600,
    )


def test_arrow_udf_batch_size_is_bounded(spark):
    texts = spark.range(300, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    batch_bytes = batches.apply_arrow_udf(
        lambda batch: pa.array([batch.nbytes] * len(batch)), "text", "bigint"
    )
    assert (
        max(collect_sorted_rows(texts, batch_bytes))[0] < 1.1 * batches.MAX_BATCH_BYTES
    )


def test_prefix_scan_computes_cumulative_sums_for_varying_array_lengths(spark):
    arrays_df = spark.range(70).selectExpr(
        "slice(sequence(1, 70), 1, int(id)) AS values"
    )
    for values, sums in collect_sorted_rows(
        arrays_df, "values", prefix_scan(F.col("values"), operator.add)
    ):
        assert sums == list(accumulate(values))

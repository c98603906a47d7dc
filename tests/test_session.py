from pathlib import Path
from types import SimpleNamespace

import pytest

from gridpulse.session import (
    CHECKPOINT_DIR_KEY,
    materialize,
    run_concurrently,
    staged,
    make_scratch_path,
    get_scratch_root,
)


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY)
    assert make_scratch_path(spark, "x").startswith(
        checkpoint_dir
    ) and make_scratch_path(spark, "x") != make_scratch_path(spark, "x")
    assert materialize(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    with staged(spark.range(3), "short-lived") as df:
        assert df.count() == 3 and list(Path(checkpoint_dir).glob("short-lived-*"))
    assert not list(Path(checkpoint_dir).glob("short-lived-*"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_scratch_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)

import random
from itertools import pairwise, product

from pyspark.sql import functions as F

from gridpulse.operators.components import connected_components
from gridpulse.operators.joins import skew_aware_join
from gridpulse.session import materialize
from tests.brute_force import smallest_reachable
from tests.compare import collect_sorted_rows


def test_connected_components_on_chain_star_and_random_graphs(table):
    rng = random.Random(2)
    edges = [
        *pairwise(rng.sample(range(-100, 100), 200)),
        *product([5000], range(1000, 1600)),
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)
    ]
    edges += [(7000, 7000), (7001, 7002), (7002, 7001)]
    roots = smallest_reachable({node for edge in edges for node in edge}, edges)
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert (
        collect_sorted_rows(
            connected_components(table("node bigint, other bigint", edges))
        )
        == expected
    )


def test_skew_aware_join_distributes_hot_key_across_partitions(spark, settings):
    settings("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(90_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    joined_df = skew_aware_join(
        skewed_df,
        materialize(skewed_df.groupBy("key").count()),
        "key",
        size="count",
        spread_by="id",
    )
    hot_key_counts = (
        joined_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count_if(F.col("key") < 0))
    )
    assert (
        joined_df.count() == 90_000
        and max(n for _, n in collect_sorted_rows(hot_key_counts)) < 30_000 / 2
    )

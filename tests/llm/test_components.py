"""Tests for connected components and group aggregates."""

from __future__ import annotations

import random
from itertools import pairwise

from pyspark.sql.functions import count, expr, spark_partition_id

from desklens.llm.components import connected_components
from desklens.llm.groups import with_group_aggregates
from tests.helpers import session_settings
from tests.llm.corpora import connected_component_ids


def test_components_of_shuffled_chain_star_and_random_edges(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(rng.sample(range(60), 60)),
        *((399, leaf) for leaf in range(100, 399)),
        *((rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)),
        (70, 70),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    ).collect()
    roots = enumerate(connected_component_ids(range(600), edges))
    assert sorted(map(tuple, actual)) == [
        (node, root) for node, root in roots if node != root
    ]


def test_group_aggregates_keep_hot_key_spread_across_partitions(spark):
    skewed_df = spark.range(9000).withColumn("key", expr("if(id % 3 > 0, id, 0)"))
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        result_df = with_group_aggregates(skewed_df, ["key"], ["id"], size=count("*"))
        partition_counts = (
            result_df.groupBy("size", spark_partition_id()).count().collect()
        )
    hot_key_counts = [row["count"] for row in partition_counts if row.size == 3000]
    assert sum(hot_key_counts) == 3000
    assert max(hot_key_counts) < 600

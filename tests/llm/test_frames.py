"""Test the DataFrame helpers shared by the corpus operators."""

from pyspark.sql import functions as F

from tests.builders import get_physical_plan
from tillhouse.llm.frames import join_summary


def test_join_summary_splits_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    skewed_df = session.range(9000, numPartitions=6).withColumn(
        "key", F.least("id", F.lit(1000))
    )
    joined_df = join_summary(skewed_df, skewed_df.groupBy("key").count(), "key")
    with_partition_id_df = joined_df.withColumn("task", F.spark_partition_id())
    rows = with_partition_id_df.collect()
    assert sorted(row.id for row in rows) == list(range(9000))
    assert all(row["count"] == (8000 if row.key == 1000 else 1) for row in rows)
    assert "skew=true" in get_physical_plan(with_partition_id_df)
    assert len({row.task for row in rows if row.key == 1000}) > 1

"""Consumer offsets: the commit log, lag, and where a (re)play starts.

``committed_offsets`` holds one row per commit of a consumer group for a
topic partition; the commit in force is the latest by commit time, ties going
to the larger offset. The offset tables here hold one row per group and
partition, a size bounded by the topic's partition count, so joins of
records against them broadcast that side and never shuffle the records by
partition (one partition may hold a third of the topic).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP_PARTITION = ["group_id", "topic", "partition"]


def latest_commits(commits: DataFrame) -> DataFrame:
    """The commit in force per group, topic and partition, with the number of
    commits. A later commit wins even with a lower offset (a reset)."""
    order = F.struct("commit_time", "committed_offset")
    return commits.groupBy(*GROUP_PARTITION).agg(
        F.max_by("committed_offset", order).alias("committed_offset"),
        F.unix_millis(F.max("commit_time")).alias("commit_ms"),
        F.count(F.lit(1)).alias("commits"),
    )


def offset_resets(commits: DataFrame) -> DataFrame:
    """Commits that moved a group's offset backwards (a reset or replay).

    Commits are ordered by commit time, ties by offset; repeating an offset is
    not a reset.
    """
    w = Window.partitionBy(*GROUP_PARTITION).orderBy("commit_time", "committed_offset")
    return (
        commits.withColumn("previous_offset", F.lag("committed_offset").over(w))
        .where(F.col("committed_offset") < F.col("previous_offset"))
        .select(
            "group_id",
            "partition",
            F.unix_millis("commit_time").alias("commit_ms"),
            "previous_offset",
            "committed_offset",
        )
    )


def partition_ends(records: DataFrame) -> DataFrame:
    """Per topic partition: its smallest offset and end offset (largest + 1)."""
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("start_offset"),
        (F.max("offset") + 1).alias("end_offset"),
    )


def unread_records(records: DataFrame, commits_in_force: DataFrame) -> DataFrame:
    """Records at or after the committed offset of their partition.

    ``commits_in_force`` has topic, partition and committed_offset for one
    group; partitions without a commit are read from the earliest offset.
    """
    # One row per topic partition: a bounded broadcast, so the records are
    # never shuffled by partition (where one partition could hold a third).
    c = F.broadcast(commits_in_force.select("topic", "partition", "committed_offset"))
    return (
        records.join(c, ["topic", "partition"], "left")
        .where(F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset")))
        .drop("committed_offset")
    )


def consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Per group and partition of the records: committed offset (the
    partition's first offset when the group has none), end offset, lag and
    the number of records remaining.

    ``records`` may hold copies of a record: the offset range ignores them
    (a partial min/max), and the remaining records are counted after one
    de-duplication. Every group is paired with every partition of the topic
    it commits for, through an equi-join on the topic.
    """
    ends = partition_ends(records)
    groups = commits.select("group_id", "topic").distinct()
    in_force = latest_commits(commits).select(*GROUP_PARTITION, "committed_offset")
    positions = (
        groups.join(ends, "topic")
        .join(in_force, GROUP_PARTITION, "left")
        .select(
            *GROUP_PARTITION,
            F.coalesce("committed_offset", "start_offset").alias("committed_offset"),
            "end_offset",
        )
    )
    # One row per group and partition: a bounded broadcast; the records
    # stay where they are and are counted map-side.
    remaining = (
        records.select("topic", "partition", "offset")
        .dropDuplicates(["topic", "partition", "offset"])
        .join(F.broadcast(positions.select(*GROUP_PARTITION, "committed_offset")), ["topic", "partition"])
        .where(F.col("offset") >= F.col("committed_offset"))
        .groupBy(*GROUP_PARTITION)
        .agg(F.count(F.lit(1)).alias("remaining"))
    )
    return positions.join(remaining, GROUP_PARTITION, "left").select(
        "group_id",
        "partition",
        "committed_offset",
        "end_offset",
        (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
        F.coalesce("remaining", F.lit(0)).cast("bigint").alias("remaining"),
    )


def offsets_for_time(records: DataFrame, t_ms: int) -> DataFrame:
    """Per topic partition, the smallest offset whose record time is at or
    after ``t_ms`` (null when none); later records with smaller times do not
    change it."""
    rm = F.unix_millis("timestamp")
    return records.groupBy("topic", "partition").agg(F.min(F.when(rm >= F.lit(t_ms), F.col("offset"))).alias("offset"))


def records_from(records: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Records at or after a per-partition start offset; partitions without
    one (null) give nothing."""
    s = start_offsets.select("topic", "partition", F.col("offset").alias("_start")).where(F.col("_start").isNotNull())
    # One row per topic partition: a bounded broadcast.
    return records.join(F.broadcast(s), ["topic", "partition"]).where(F.col("offset") >= F.col("_start")).drop("_start")

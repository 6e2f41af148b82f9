"""Health checks for the flow topic: payload key coverage, publish lag and offset gaps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.functions.times import micros_between
from flowwarden.operators.joins import skew_aware_join
from flowwarden.operators.messages import decode_flow_json, decode_messages
from flowwarden.operators.ordered import OrderedGroups, last_before, sum_preceding
from flowwarden.sources.storage import materialize


def profile_message_keys(messages: DataFrame) -> DataFrame:
    """Report message and null counts, coverage and time range per key in the parseable payloads."""
    # An empty object yields one row with a null key, so that it counts towards the total.
    entries_df = (
        decode_flow_json(messages)
        .filter(F.col("data").isNotNull())
        .select(
            "sent_at", F.posexplode_outer("data").alias("place", "message_key", "value")
        )
    )
    key_stats_df = materialize(
        entries_df.groupBy("message_key").agg(
            F.count("*").alias("message_count"),
            F.count_if(F.col("value").isNull()).alias("null_count"),
            F.count_if(F.zeroifnull("place") == 0).alias("messages_opened"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )
    parsed_message_count = key_stats_df.agg(F.sum("messages_opened")).scalar()
    return key_stats_df.filter(F.col("message_key").isNotNull()).select(
        "message_key",
        "message_count",
        "null_count",
        (F.col("message_count") / parsed_message_count).alias("coverage"),
        "first_sent_at",
        "last_sent_at",
    )


def compute_publish_lag(messages: DataFrame) -> DataFrame:
    """Compute exact quantiles of the lag from a flow's first packet to publish, per source file."""
    lag = micros_between(F.col("ts"), F.col("sent_at")).alias("lag")
    lag_counts_df = materialize(
        decode_messages(messages, features=())
        .filter("source_file IS NOT NULL AND ts IS NOT NULL")
        .groupBy("source_file", lag)
        .agg(F.count("*").alias("messages"))
    )
    file_counts_df = lag_counts_df.groupBy("source_file").agg(
        F.sum("messages").alias("message_count")
    )
    ranked = OrderedGroups.of(lag_counts_df, ["source_file"], ["lag"]).look_back(
        shorter=sum_preceding(F.col("messages"))
    )

    def nearest_rank_percentile(percentile: int) -> Column:
        reaches_rank = (F.col("shorter") + F.col("messages")) * 100 >= F.col(
            "message_count"
        ) * percentile
        return F.min(F.when(reaches_rank, F.col("lag")))

    return (
        skew_aware_join(ranked.rows, file_counts_df, ["source_file"])
        .groupBy("source_file", "message_count")
        .agg(
            F.min("lag").alias("min_lag_us"),
            nearest_rank_percentile(50).alias("median_lag_us"),
            nearest_rank_percentile(95).alias("p95_lag_us"),
            F.max("lag").alias("max_lag_us"),
        )
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between messages, per ``msg_partition`` if that column exists."""
    partition_cols = [name for name in messages.columns if name == "msg_partition"]
    offsets_df = messages.select(*partition_cols, "msg_offset", "sent_at")
    with_previous = OrderedGroups.of(
        offsets_df, partition_cols, ["msg_offset"]
    ).look_back(lower=last_before(F.struct("msg_offset", "sent_at")))
    return with_previous.rows.filter("msg_offset > lower.msg_offset + 1").selectExpr(
        *partition_cols,
        "lower.msg_offset + 1 AS first_missing",
        "msg_offset - 1 AS last_missing",
        "msg_offset - 1 - lower.msg_offset AS missing_count",
        "lower.sent_at AS sent_before",
        "sent_at AS sent_after",
    )

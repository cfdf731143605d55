"""Learn settings and rules from message traffic. All models are frequency tables."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions import clock
from millrace.operators.joins import lookup_join
from millrace.operators.parsing import with_json_members
from millrace.operators.records import POSITION_COLUMNS
from millrace.operators.routing import ADDRESS, USER, is_address, is_user
from millrace.operators.running import (
    highest,
    min_following,
    with_running_aggregates,
    time_block,
    total,
    sum_following,
)
from millrace.storage import Scratch

# Prior weights (message pseudo-counts) for smoothing a fine-grained estimate towards a coarser one.
_FIELD_SET_PRIOR = 2
_CONTEXT_PRIOR = 200
_RECENT_WINDOW = timedelta(minutes=5)


def learn_quiet_period(records: DataFrame, key: str = "user_id") -> DataFrame:
    """Find the threshold per topic that best separates gaps within bursts from gaps between them.

    This is exact k-means clustering (k=2) of the log gap lengths: prefix and suffix sums give the
    between-cluster variance for every candidate threshold.
    """
    ts = clock.epoch_micros(F.col("msg_ts"))
    keyed = records.dropna(subset=key).select("topic", key, "msg_ts")
    lagged = with_running_aggregates(
        keyed, ["topic", key], ["msg_ts"], time_block(), before=highest(ts, False)
    )
    gap_counts = (
        lagged.select("topic", ((ts - F.col("before")) / 1_000_000).alias("seconds"))
        .filter(F.col("seconds") > 0)
        .groupBy("topic", "seconds")
        .count()
    )
    count = F.col("count")
    log_sum = F.col("count") * F.log("seconds")
    splits = with_running_aggregates(
        gap_counts,
        ["topic"],
        ["seconds"],
        F.floor(F.log("seconds") * 256),
        short=total(count),
        short_sum=total(log_sum),
        long=sum_following(count, inclusive=False),
        long_sum=sum_following(log_sum, inclusive=False),
        next_seconds=min_following(F.col("seconds"), inclusive=False),
    ).filter(F.col("long") > 0)
    mean_diff = F.col("long_sum") / F.col("long") - F.col("short_sum") / F.col("short")
    split_score = mean_diff * mean_diff * F.col("short") * F.col("long")
    midpoint = ((F.col("seconds") + F.col("next_seconds")) / 2).alias("seconds")
    best_split = F.max(F.struct(split_score, midpoint, "short", "long"))
    return splits.groupBy("topic").agg(
        (best_split["short"] + best_split["long"]).alias("pause_count"),
        best_split["seconds"].alias("threshold_seconds"),
        best_split["short"].alias("short_count"),
    )


def learn_router(messages: DataFrame, train_before: Column) -> DataFrame:
    """Predict each message's type from its field names, training on earlier labeled messages.

    Naive Bayes over individual field names scores any field set, including unseen ones. For sets
    in the training data, that score is only a prior that observed label counts can outweigh.
    """
    scratch = Scratch(messages.sparkSession, "router")
    examples = scratch.store(_field_sets(messages, train_before))
    label = F.when(F.col("in_training"), F.col("known_type"))
    label_counts = examples.groupBy("names").agg(
        F.count_if(label == USER).alias("users"),
        F.count_if(label == ADDRESS).alias("addresses"),
    )
    return lookup_join(
        examples, _fit_router(scratch.store(label_counts)), ["names"]
    ).drop("names")


def learn_address_arrival(
    routed: DataFrame, timeout: timedelta, train_before: Column
) -> DataFrame:
    """Predict the probability that an address follows a user message within ``timeout``.

    Messages from ``train_before`` onwards are scored. The base rate of a message's ``channel`` is
    refined by whether its key had a recent user or address message. Messages whose timeout had not
    elapsed by the cutoff are excluded from training.
    """
    examples = Scratch(routed.sparkSession, "arrivals").store(
        _arrival_examples(routed, timeout)
    )
    training_set = examples.filter(F.col("msg_ts") + timeout < train_before)
    context_counts = training_set.groupBy("sender", "context").agg(
        F.count("*").alias("seen"), F.count_if("address_followed").alias("followed")
    )
    # Window partitions are small: there are at most four contexts per sender.
    sender_window = Window.partitionBy("sender")
    base_rate = F.sum("followed").over(sender_window) / F.sum("seen").over(
        sender_window
    )
    smoothed_count = F.col("followed") + _CONTEXT_PRIOR * F.col("base")
    smoothed_rate = smoothed_count / (F.col("seen") + _CONTEXT_PRIOR)
    model = (
        context_counts.withColumn("base", base_rate)
        .groupBy("sender", "base")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("context", smoothed_rate))
            ).alias("rates")
        )
    )
    probability = F.coalesce(F.try_element_at("rates", "context"), "base", F.lit(0.5))
    return lookup_join(
        examples.filter(F.col("msg_ts") >= train_before), model, ["sender"]
    ).select(
        *POSITION_COLUMNS,
        "user_id",
        "address_followed",
        probability.alias("probability"),
    )


def _field_sets(messages: DataFrame, train_before: Column) -> DataFrame:
    """Extract each message's sorted non-null field names and its type, if known.

    The names exclude ``entity_type``. Messages with no non-null fields are dropped.
    """
    field_names = F.filter("members", lambda member: member["json_type"] != "null")[
        "field_name"
    ]
    labels = F.filter("members", lambda member: member["field_name"] == "entity_type")[
        "string"
    ]
    known_type = F.when(F.col("stated").isin(USER, ADDRESS), F.col("stated"))
    return (
        with_json_members(messages, "msg_value")
        .withColumns({"present": field_names, "stated": F.get(labels, 0)})
        .filter(F.size("present") > 0)
        .select(
            *POSITION_COLUMNS,
            known_type.alias("known_type"),
            (known_type.isNotNull() & (F.col("msg_ts") < train_before)).alias(
                "in_training"
            ),
            F.sort_array(F.array_remove("present", "entity_type")).alias("names"),
        )
    )


def _fit_router(label_counts: DataFrame) -> DataFrame:
    """Compute ``predicted_type`` per set of ``names`` from ``users`` and ``addresses`` counts."""
    users = F.zeroifnull(F.sum("users"))
    addresses = F.zeroifnull(F.sum("addresses"))
    user_total, address_total = label_counts.agg(users, addresses).first()
    user_rate = (users + 1) / (user_total + 2)
    address_rate = (addresses + 1) / (address_total + 2)

    exploded = label_counts.withColumn("name", F.explode_outer("names"))
    log_likelihood_ratios = (
        exploded.filter(
            F.col("name").isNotNull() & (F.col("users") + F.col("addresses") > 0)
        )
        .groupBy("name")
        .agg(
            F.log(user_rate / address_rate).alias("if_present"),
            F.log((1 - user_rate) / (1 - address_rate)).alias("if_absent"),
        )
    )
    (all_absent_log_ratio,) = log_likelihood_ratios.agg(
        F.zeroifnull(F.sum("if_absent"))
    ).first()
    intercept = math.log((user_total + 1) / (address_total + 1)) + all_absent_log_ratio
    log_odds = intercept + F.zeroifnull(F.sum(F.col("if_present") - F.col("if_absent")))
    # tanh(log_odds / 2) equals P(user) - P(address).
    margin = (
        F.max("users") - F.max("addresses") + _FIELD_SET_PRIOR * F.tanh(log_odds / 2)
    )
    return (
        lookup_join(exploded, log_likelihood_ratios, ["name"])
        .groupBy("names")
        .agg(F.when(margin > 0, USER).otherwise(ADDRESS).alias("predicted_type"))
    )


def _arrival_examples(routed: DataFrame, timeout: timedelta) -> DataFrame:
    """Build one example per user message: sender, recent activity and ``address_followed``."""
    ts = F.col("msg_ts")
    with_neighbors = with_running_aggregates(
        routed.withColumn("is_user", is_user()),
        ["user_id"],
        ["msg_ts", "is_user", *POSITION_COLUMNS],
        time_block(),
        user_before=highest(F.when(is_user(), ts), inclusive=False),
        address_before=highest(F.when(is_address(), ts)),
        address_after=min_following(F.when(is_address(), ts)),
    )

    def is_within(gap: Column, limit: timedelta) -> Column:
        return F.coalesce((gap > timedelta(0)) & (gap <= limit), F.lit(False))

    recent = [
        is_within(ts - F.col(name), _RECENT_WINDOW)
        for name in ("user_before", "address_before")
    ]
    return with_neighbors.filter("is_user").select(
        *POSITION_COLUMNS,
        "msg_ts",
        "user_id",
        F.struct("channel").alias("sender"),
        (recent[0].cast("int") * 2 + recent[1].cast("int")).alias("context"),
        is_within(F.col("address_after") - ts, timeout).alias("address_followed"),
    )

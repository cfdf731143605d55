"""Identity resolution: primary key changes, deleted users and duplicate accounts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.cdc.log import CREATE, DELETE, LOG_ORDER, UPDATE, log_block
from millrace.functions.emails import normalized_email
from millrace.operators.graphs import connected_components, resolve_chain_origins
from millrace.operators.joins import broadcast_if_small, lookup_join
from millrace.operators.latest import latest_per_key
from millrace.operators.records import extract_fields
from millrace.operators.running import latest, with_running_aggregates
from millrace.storage import materialize, work_folder

PLACEHOLDER_EMAILS = ("none@unknown.example",)


def key_lineage(changes: DataFrame) -> DataFrame:
    """Return ``new_id``, ``previous_id``, ``first_id`` and ``hop_count`` for each key change.

    Each row has the log position of the insert. Ids are reused, so a key change extends a chain
    only if it deletes the same row that another key change inserted.
    """
    position = F.struct(*LOG_ORDER)
    is_key_change_insert = (F.col("op") == CREATE) & F.col("partner_id").isNotNull()
    previous_change = latest(
        F.struct(F.when(is_key_change_insert, position).alias("position")),
        inclusive=False,
    )
    with_previous = with_running_aggregates(
        _pair_key_changes(changes),
        ["id"],
        LOG_ORDER,
        log_block(),
        arrival=previous_change,
    )
    edges = with_previous.filter(
        (F.col("op") == DELETE) & F.col("partner_id").isNotNull()
    ).select(
        position.withField("log_row", F.col("log_row") + 1).alias("node"),
        F.col("arrival.position").alias("parent"),
        F.col("id").alias("origin"),
        F.col("partner_id").alias("new_id"),
        F.col("id").alias("previous_id"),
    )
    return resolve_chain_origins(edges).select(
        "node.*",
        "new_id",
        "previous_id",
        F.col("origin").alias("first_id"),
        F.col("depth").alias("hop_count"),
    )


def deleted_ids(changes: DataFrame) -> DataFrame:
    """Return ids whose latest change is a delete that is not part of a primary key change."""
    latest_changes = latest_per_key(
        changes.select("id", "op", *LOG_ORDER), ["id"], LOG_ORDER
    )
    inserts = changes.filter(F.col("op") == CREATE).select(*LOG_ORDER).distinct()
    pre_insert_positions = inserts.withColumn("log_row", F.col("log_row") - 1)
    deletes = latest_changes.filter(F.col("op") == DELETE)
    return deletes.join(pre_insert_positions, list(LOG_ORDER), "left_anti").select("id")


def exclude_users(messages: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop messages whose key or ``user_id`` field matches any of ``ids``, compared as strings."""
    string_ids = ids.select(F.col("id").cast("string"))
    excluded = broadcast_if_small(
        materialize(string_ids, work_folder(ids.sparkSession, "ids"))
    )
    filtered_by_key = lookup_join(
        messages, excluded.toDF("msg_key"), ["msg_key"], "left_anti"
    )
    parsed = extract_fields(filtered_by_key, ["user_id"])
    return lookup_join(parsed, excluded.toDF("user_id"), ["user_id"], "left_anti").drop(
        "user_id"
    )


def duplicate_clusters(
    snapshot: DataFrame,
    changes: DataFrame,
    placeholders: Sequence[str] = PLACEHOLDER_EMAILS,
) -> DataFrame:
    """Cluster ids linked by shared emails, returning ``cluster_id`` and ``cluster_size`` per id.

    Each id is linked only to the smallest id with the same email, so a widely shared email
    produces one edge per id rather than one per pair.
    """
    email_history = snapshot.select("id", "email").unionByName(
        changes.select(
            "id", F.explode(F.array("old_email", "new_email")).alias("email")
        )
    )
    email = normalized_email(F.col("email"))
    cleaned = email_history.withColumn(
        "email", F.when(~email.isin(list(placeholders)), email)
    )
    user_emails = materialize(
        cleaned.distinct(), work_folder(snapshot.sparkSession, "holders")
    )

    valid_emails = user_emails.filter(F.col("email").isNotNull())
    email_stats = valid_emails.groupBy("email").agg(
        F.min("id").alias("b"), F.count("*").alias("holders")
    )
    edges = lookup_join(
        valid_emails, email_stats.filter(F.col("holders") > 1), ["email"], "inner"
    )
    components = connected_components(edges.select(F.col("id").alias("a"), "b"))
    return (
        user_emails.select("id")
        .distinct()
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "id",
            F.coalesce("component", "id").alias("cluster_id"),
            F.coalesce("size", F.lit(1)).alias("cluster_size"),
        )
    )


def _pair_key_changes(changes: DataFrame) -> DataFrame:
    """Return distinct inserts and deletes, linking each key change's pair via ``partner_id``."""
    op, log_row = F.col("op"), F.col("log_row")
    delete_row = F.when(op == CREATE, log_row - 1).otherwise(log_row).alias("log_row")
    pairs = (
        changes.filter(op != UPDATE)
        .groupBy("log_file", "log_pos", delete_row)
        .agg(
            *(
                F.max(F.when(op == op_code, F.col("id"))).alias(op_code)
                for op_code in (DELETE, CREATE)
            )
        )
    )
    change_structs = [
        F.struct(
            (log_row + offset).alias("log_row"),
            F.lit(op_code).alias("op"),
            F.col(op_code).alias("id"),
            F.col(partner_op).alias("partner_id"),
        )
        for offset, (op_code, partner_op) in enumerate(
            [(DELETE, CREATE), (CREATE, DELETE)]
        )
    ]
    return pairs.select(
        "log_file", "log_pos", F.inline(F.array(*change_structs))
    ).dropna(subset="id")

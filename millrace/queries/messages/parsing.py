"""Queries that parse raw user and address messages into routed records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import records, routing
from millrace.operators.records import ENTITY_FIELDS, POSITION_COLUMNS
from millrace.operators.rejects import REJECT_REASON, accepted, rejected
from millrace.operators.routing import ROUTE, ROUTING_FIELDS
from millrace.sinks.folders import write_partitioned
from millrace.sources.documents import extract_document_entities
from millrace.sources.tables import read_table
from millrace.storage import work_folder


def extract_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract known fields as strings, keeping plain-text payloads in the ``message`` column."""
    parsed_df = records.to_records(read_table(spark, tables_dir, "entity_messages"))
    fields_df = parsed_df.select(*POSITION_COLUMNS, *ENTITY_FIELDS, "message")
    return fields_df.withColumnRenamed("timestamp", "payload_ts")


def to_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert messages to job input records using lenient field extraction."""
    records_df = records.to_records(
        read_table(spark, tables_dir, "entity_messages"), mode="lenient"
    )
    return records_df.withColumnRenamed("timestamp", "payload_ts")


def records_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serialise each message's record to the JSON that a topic sink would publish."""
    records_df = records.to_records(
        read_table(spark, tables_dir, "entity_messages"), mode="lenient"
    )
    return records_df.select(
        *POSITION_COLUMNS, records.record_to_json(records_df).alias("msg_value")
    )


def infer_entity_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count messages by topic, declared entity type and resolved entity type."""
    parsed_df = records.extract_fields(
        read_table(spark, tables_dir, "entity_messages"), ROUTING_FIELDS
    )
    stated_type = F.col("entity_type")
    resolved_type = routing.infer_entity_type()
    grouped = parsed_df.groupBy(
        "topic", stated_type.alias("stated_type"), resolved_type.alias("resolved_type")
    )
    return grouped.agg(F.count("*").alias("message_count"))


def project_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return user messages with all of their fields."""
    return routing.users(_route_with_all_fields(spark, tables_dir))


def project_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return address messages with all of their fields."""
    return routing.addresses(_route_with_all_fields(spark, tables_dir))


def route_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route users and addresses by payload alone and write them partitioned by entity type."""
    parsed_df = records.extract_fields(read_table(spark, tables_dir, "entity_messages"))
    routed_df = accepted(routing.route(parsed_df)).select(
        *POSITION_COLUMNS,
        F.col(ROUTE).alias("entity_type"),
        F.col("entity_type").isNull().alias("inferred"),
        *("user_id", "name", "email", "address_id", "street", "city"),
        F.col("timestamp").alias("payload_ts"),
    )
    return write_partitioned(routed_df, work_folder(spark, "entities"), "entity_type")


def reject_unknown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write messages that enrichment cannot use as dead letters, partitioned by reject reason."""
    routed_df = routing.route_messages(read_table(spark, tables_dir, "entity_messages"))
    dead_letters_df = write_partitioned(
        rejected(routed_df).select(
            *records.ENVELOPE_COLUMNS, "msg_value", ROUTE, REJECT_REASON
        ),
        work_folder(spark, "dead-letters"),
        REJECT_REASON,
    )
    return dead_letters_df.select(
        *POSITION_COLUMNS,
        F.col(REJECT_REASON).alias("reason"),
        F.col(ROUTE).alias("entity_type"),
        "msg_value",
    )


def dead_letter_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Try to repair rejects, write them partitioned by outcome and return the repaired ones."""
    routed_df = routing.route_messages(
        read_table(spark, tables_dir, "entity_messages"), ENTITY_FIELDS
    )
    outcome = F.when(F.col(REJECT_REASON).isNull(), "repaired").otherwise("rejected")
    replayed_df = routing.repair_rejects(rejected(routed_df)).withColumn(
        "outcome", outcome
    )
    written_df = write_partitioned(
        replayed_df, work_folder(spark, "repairs"), "outcome"
    )
    return written_df.filter(F.col("outcome") == "repaired").select(
        *POSITION_COLUMNS,
        F.col(ROUTE).alias("entity_type"),
        "user_id",
        "type_repaired",
        "id_repaired",
    )


def document_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten user documents into user and address records structured like topic messages."""
    return extract_document_entities(
        read_table(spark, tables_dir, "user_documents")
    ).drop("modified_at")


def _route_with_all_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    fields = ["name", "email", "address_id", "street", "city", "timestamp"]
    routed_df = routing.entities(
        read_table(spark, tables_dir, "entity_messages"), fields
    )
    return routed_df.withColumnRenamed("timestamp", "payload_ts")

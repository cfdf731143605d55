"""Route messages as users or addresses based on their content, and handle unroutable messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.parsing import with_json_fields
from millrace.operators.records import MESSAGE_ORDER, extract_fields
from millrace.operators.rejects import (
    REJECT_REASON,
    accepted,
    mark_rejects,
    require_field,
)

USER = "user"
ADDRESS = "address"

# Column holding the type used for routing. The original ``entity_type`` is left unchanged.
ROUTE = "route"

ROUTING_FIELDS = ("entity_type", "user_id", "address_id", "email", "name", "street")


def is_user() -> Column:
    """Return whether a routed record is a user."""
    return F.col(ROUTE) == USER


def is_address() -> Column:
    """Return whether a routed record is an address."""
    return F.col(ROUTE) == ADDRESS


def infer_entity_type() -> Column:
    """Return ``entity_type`` if set, otherwise infer it from the non-null fields."""
    has_user_fields = F.coalesce("email", "name").isNotNull()
    has_address_fields = F.coalesce("street", "address_id").isNotNull()
    return F.coalesce(
        "entity_type", F.when(has_user_fields, USER).when(has_address_fields, ADDRESS)
    )


def route(records: DataFrame, key: str = "user_id") -> DataFrame:
    """Add ``route`` and flag records with a null key or a type not exactly user or address."""
    reject_reason = F.when(F.col(ROUTE).isNull(), "no_type").when(
        ~F.col(ROUTE).isin(USER, ADDRESS), "unknown_type"
    )
    return require_field(
        mark_rejects(records.withColumn(ROUTE, infer_entity_type()), reject_reason), key
    )


def route_messages(messages: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Parse and route messages, with separate reject reasons for parsing and routing failures."""
    parsed = with_json_fields(
        messages, "msg_value", _with_routing_fields(fields), valid_flag="_valid"
    )
    reject_reason = F.when(F.col("msg_value").isNull(), "no_payload").when(
        ~F.col("_valid"), "not_an_object"
    )
    return route(mark_rejects(parsed, reject_reason).drop("_valid"))


def entities(
    messages: DataFrame, fields: Sequence[str] = (), mode: str = "json"
) -> DataFrame:
    """Return valid users and addresses with sort columns, ``route``, ``user_id`` and ``fields``."""
    routed = accepted(
        route(extract_fields(messages, _with_routing_fields(fields), mode))
    )
    return routed.select(*MESSAGE_ORDER, ROUTE, "user_id", *fields)


def users(routed: DataFrame) -> DataFrame:
    """Filter routed records to users, keeping all their fields."""
    return routed.filter(is_user()).drop(ROUTE)


def addresses(routed: DataFrame) -> DataFrame:
    """Filter routed records to addresses, keeping all their fields."""
    return routed.filter(is_address()).drop(ROUTE)


def repair_rejects(rejects: DataFrame) -> DataFrame:
    """Apply two safe repairs to rejected records and route them again.

    ``entity_type`` is trimmed and lowercased, and a missing ``user_id`` is filled from the message
    key. ``type_repaired`` and ``id_repaired`` indicate which repairs were applied. Records that
    still cannot be routed remain rejected.
    """
    normalized_type = F.nullif(F.lower(F.trim("entity_type")), F.lit(""))
    is_unparseable = F.col(REJECT_REASON).isin("no_payload", "not_an_object")
    repaired_columns = {
        "type_repaired": ~normalized_type.eqNullSafe(F.col("entity_type")),
        "id_repaired": F.col("user_id").isNull() & F.col("msg_key").isNotNull(),
        "entity_type": normalized_type,
        "user_id": F.coalesce("user_id", "msg_key"),
        REJECT_REASON: F.when(is_unparseable, F.col(REJECT_REASON)),
    }
    return route(rejects.withColumns(repaired_columns))


def _with_routing_fields(fields: Sequence[str]) -> list[str]:
    return list(dict.fromkeys([*ROUTING_FIELDS, *fields]))

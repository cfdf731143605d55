"""Test routing, repair and validation. The malformed payloads are synthetic."""

import pytest

from millrace.operators.orders import ORDER_RULES
from millrace.operators.rejects import REJECT_REASON, accepted, rejected
from millrace.operators.routing import ROUTE, repair_rejects, route_messages
from millrace.operators.validation import (
    ValidationRule,
    parse_rules,
    validate,
    find_violations,
)
from tests.builders import frame, message, collect_sorted_rows


def test_payload_determines_route_or_first_reject_reason(spark):
    cases = [
        ({"entity_type": "address", "name": "Ann", "user_id": 1}, "address", None),
        ({"email": "", "user_id": ""}, "user", None),
        ({"address_id": "a", "user_id": 1}, "address", None),
        ({"name": "Ann", "street": "s", "user_id": 1}, "user", None),
        (
            {"entity_type": None, "name": None, "street": "s", "user_id": 1},
            "address",
            None,
        ),
        ({"entity_type": "USER", "email": "e"}, "USER", "unknown_type"),
        ({"entity_type": "", "name": "Ann", "user_id": 1}, "", "unknown_type"),
        ({"user_id": 1, "city": "Oslo"}, None, "no_type"),
        ({"name": "Ann"}, "user", "no_user_id"),
        ("[1]", None, "not_an_object"),
        (None, None, "no_payload"),
    ]
    routed_df = route_messages(
        frame(spark, [message(payload) for payload, *_ in cases])
    )
    assert routed_df.select(ROUTE, REJECT_REASON).collect() == [
        case[1:] for case in cases
    ]
    assert accepted(routed_df).count() + rejected(routed_df).count() == len(cases)


def test_repair_fixes_only_entity_type_and_missing_user_id(spark):
    cases = [
        (
            {"entity_type": " User ", "user_id": "1"},
            "9",
            ("user", "1", True, False, None),
        ),
        ({"entity_type": " ", "street": "s"}, "9", ("address", "9", True, True, None)),
        ({"name": "Ann"}, "9", ("user", "9", False, True, None)),
        ({"name": "Ann"}, None, ("user", None, False, False, "no_user_id")),
        (
            {"entity_type": "Firm", "user_id": "1"},
            "1",
            ("firm", "1", True, False, "unknown_type"),
        ),
        ("oops", None, (None, None, False, False, "not_an_object")),
    ]
    messages_df = frame(spark, [message(payload, key=key) for payload, key, _ in cases])
    repaired_df = repair_rejects(rejected(route_messages(messages_df)))
    outcomes_df = repaired_df.select(
        ROUTE, "user_id", "type_repaired", "id_repaired", REJECT_REASON
    )
    assert outcomes_df.collect() == [outcome for *_, outcome in cases]


def test_validation_reports_every_failed_check(spark):
    expected = {
        ("o-1", "0"): None,
        ("🌿🌿🌿", "-0.0"): None,
        ("🌿🌿", "5"): "order_id:min_length",
        (None, "5"): "order_id:required",
        ("o-2", "abc"): "price:min_value",
        ("", "-1"): "order_id:min_length,price:min_value",
        (None, None): "order_id:required,price:required",
    }
    orders_df = frame(spark, list(expected), "order_id string, price string")
    assert {
        row[:2]: row[2] for row in validate(orders_df, ORDER_RULES).collect()
    } == expected
    violations_df = find_violations(orders_df.filter("order_id = ''"), ORDER_RULES)
    assert collect_sorted_rows(
        violations_df, "field_name", "rule_name", "field_value"
    ) == [
        ("order_id", "min_length", ""),
        ("price", "min_value", "-1"),
    ]


def test_all_records_are_valid_without_rules(spark):
    orders_df = frame(spark, [(None,)], "price string")
    assert accepted(validate(orders_df, [])).count() == 1
    assert find_violations(orders_df, []).isEmpty()
    assert find_violations(
        orders_df, [ValidationRule("price", min_length=1, min_value=0)]
    ).isEmpty()


def test_parse_rules_coerces_strings_and_raises_on_unknown_check():
    rule_config = {
        "field": "id",
        "required": "TRUE",
        "min_length": "3",
        "min_value": "0.5",
    }
    assert parse_rules([rule_config]) == [ValidationRule("id", True, 3, 0.5)]
    with pytest.raises(ValueError, match="min_lenght"):
        parse_rules([{"field": "id", "min_lenght": 3}])

"""Test JSON parsing and lenient extraction. The malformed payloads are synthetic."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from millrace.operators.parsing import (
    with_json_elements,
    with_json_fields,
    with_json_members,
)
from millrace.operators.records import record_to_json, format_record_line, to_records
from tests import models
from tests.builders import frame, message

EDGE_CASE_PAYLOADS = [
    None,
    *(
        "",
        " ",
        "hello",
        "[1]",
        "7",
        "null",
        '"text"',
        '[{"a":1}]',
        "{}",
        "{ }",
        "{",
        "}",
    ),
    *('{"a":1.50}', '{"a":-0}', '{"a":0}', '{"a":1e999}', '{"a":1E2,"b":12345678.5}'),
    *(
        '{"a":0.10000000000000000001}',
        '{"a":123456789012345678901234567890}',
        '{"a":"1.50"}',
    ),
    *(
        '{"a": {"x" : 1.50,"y":"\\u00e9"}}',
        '{"a":[ 1,\n2 ],"b":true}',
        '{"a":"{\\"x\\": 1}"}',
    ),
    *('{"x":{"a":1.5},"a":1.50}', '{"a":1.50,"x":{"a":2.50}}', '{"a":1.50,"a":2.50}'),
    *(
        '{"a":"x","a":null}',
        '{"a":1.50,"a":"y"}',
        '{"\\u0061":1.50}',
        '{"A":1}',
        '{"a":""}',
    ),
    *(
        '{"a":"\\u0000\\n\\"\\ud83c\\udf3f"}',
        ' \t{"a" : 1.0e0 }\r\n',
        '{"a":"}","b":":1.50,"}',
    ),
    *(
        '{"a":1} x',
        '{"a":1}{"b":2}',
        '{"a":1},{"b":2}',
        '{"a":1}}',
        '{"a":1}]}',
        '{"a":1,}',
    ),
    *(
        "{'a':1}",
        "{a:1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":+1}',
        '{"a":.5}',
        '{"a":yes}',
        '{"a":"x',
    ),
    *(
        '{"a":"x\\q, "b":1}',
        '{"a":"x\ny"}',
        '{"z":"\\q","a":1}',
        '{"z":[1,],"a":1}',
        '{"a":1}\f',
    ),
    *(
        '{"a":1,',
        '{"a":1,}}',
        '{"a":"null","b":null}',
        '{"a":1\n}',
        '{"a":1}\n',
        '{"a":"\t"}',
    ),
    *(
        '{"a":1}],"more":[{"b":2}',
        '{"a":1}],"end":true,"x":[{}',
        '{"a":1},{"b":""}],"x":[{}',
    ),
    *('{"a":1}]} {}', '{"a":[{}', '{"a":"}', '{"a":1}],"error":null,"x":[{}'),
    '{"note":"' + "plain " * 50_000 + '","a":2.50}',
    '{"note":"' + 'long \\" text ' * 20_000 + '","a":2.50}',
]

WHITESPACE = st.sampled_from(["", "", " ", "\n"])
NAMES = st.sampled_from(['"a"', '"b"', '"c"', '"\\u0062"', '""'])
SCALARS = st.one_of(
    st.sampled_from(["null", "true", "false", "-0", "1.50", "2.5", "1e3", "7"]),
    st.text('a1.,:{}[]"\\\né ', max_size=6).map(json.dumps),
)


def json_objects(values):
    pairs = st.lists(
        st.tuples(
            WHITESPACE, NAMES, WHITESPACE, st.just(":"), WHITESPACE, values, WHITESPACE
        ),
        max_size=4,
    )
    return pairs.map(lambda members: "{" + ",".join(map("".join, members)) + "}")


def json_arrays(values):
    return st.lists(values, max_size=3).map(lambda items: "[" + " , ".join(items) + "]")


JSON_OBJECTS = json_objects(
    st.recursive(
        SCALARS, lambda inner: json_objects(inner) | json_arrays(inner), max_leaves=6
    )
)
MALFORMED_PAYLOADS = st.one_of(
    st.builds(
        lambda text, index: text[:index] + text[index + 1 :],
        JSON_OBJECTS,
        st.integers(0, 30),
    ),
    st.builds(
        lambda first, second: f'{first}],"b":[{second}', JSON_OBJECTS, JSON_OBJECTS
    ),
)


def create_payload_df(spark, payloads):
    return frame(spark, [message(payload) for payload in payloads])


def assert_parsing_matches_model(spark, payloads):
    parsed_df = with_json_fields(
        create_payload_df(spark, payloads), "msg_value", ["a", "b"], "valid"
    )
    for row in parsed_df.collect():
        expected = models.parse_fields(row.msg_value)
        is_valid = models.members(row.msg_value) is not None
        assert (row.a, row.b, row.valid) == (
            expected.get("a"),
            expected.get("b"),
            is_valid,
        ), row.msg_value


def test_fields_are_extracted_as_exact_text_from_valid_objects_only(spark):
    assert_parsing_matches_model(spark, EDGE_CASE_PAYLOADS)


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(JSON_OBJECTS | MALFORMED_PAYLOADS, min_size=60, max_size=80))
def test_parsing_generated_payloads_matches_reference_model(spark, payloads):
    assert_parsing_matches_model(spark, payloads)


def test_deeply_nested_json_preserves_source_text(spark):
    nested_json = '[1.0, {"]": ' * 40 + '"[,"' + "}, 2e0]" * 40
    payload = (
        f'{{"deep":{nested_json},"a":1.50,"b":[{{"x":"y"}}, {nested_json} ,1e999]}}'
    )
    assert_parsing_matches_model(spark, [payload])
    elements_df = with_json_elements(
        create_payload_df(spark, [payload]), "msg_value", "b"
    )
    assert elements_df.first().b == ['{"x":"y"}', nested_json, "1e999"]


def test_field_names_can_contain_dots_and_regex_metacharacters(spark):
    messages_df = create_payload_df(spark, ['{"axb":"no","a.b":"yes"}'])
    for mode in ("json", "lenient"):
        assert to_records(messages_df, ["a.b"], mode).first()["a.b"] == "yes"


def test_member_type_comes_from_last_occurrence_of_key(spark):
    type_by_prefix = dict(
        zip('"tfn[{', ["string", "boolean", "boolean", "null", "array", "object"])
    )
    for row in with_json_members(
        create_payload_df(spark, EDGE_CASE_PAYLOADS), "msg_value"
    ).collect():
        raw_members = models.members(row.msg_value)
        if raw_members is None:
            assert row.members is None, row.msg_value
        else:
            expected = [
                (name, type_by_prefix.get(text[0], "number"))
                for name, text in raw_members.items()
            ]
            assert sorted(member[:2] for member in row.members) == sorted(
                expected
            ), row.msg_value


def test_elements_are_extracted_only_from_json_arrays(spark):
    expected = {
        '{"a":[{"x":1.50}, "s,]" ,null,[1]]}': ['{"x":1.50}', '"s,]"', "null", "[1]"],
        '{"a":"[1,2]"}': [],
        '{"a":{"b":[1]}}': [],
        '{"a":[ ]}': [],
        '{"a":null}': [],
        '{"b":[1]}': [],
    }
    elements_df = with_json_elements(
        create_payload_df(spark, expected), "msg_value", "a"
    )
    assert dict(elements_df.select("msg_value", "a").collect()) == expected


def test_lenient_extraction_and_parsing_differ_as_documented(spark):
    lenient_and_parsed = {
        '{"name":"Ada"}': ("Ada", "Ada"),
        '{"name":42}': ("42", "42"),
        '{"name":" Ada\t"}': ("Ada", None),
        '{"name":" Ada "}': ("Ada", " Ada "),
        '{"name":" Ada"}': (" Ada", " Ada"),
        '{"name":"Lee, Ann"}': ("Lee", "Lee, Ann"),
        '{"name":null}': ("null", None),
        '{"name":""}': (None, ""),
        '{"name": ""}': ("", ""),
        '{"name":"A \\"B\\""}': ("A \\", 'A "B"'),
        '{"p":{"name":"X"},"name":"Y"}': ("X", "Y"),
        '{"name":u1}': ("u1", None),
        '{"zip":"0150"}': (None, None),
        '{"name":"Ada"}\n': (None, "Ada"),
    }
    messages_df = create_payload_df(spark, lenient_and_parsed)
    for index, mode in enumerate(["lenient", "json"]):
        actual = dict(
            to_records(messages_df, mode=mode).select("raw_message", "name").collect()
        )
        assert actual == {
            payload: names[index] for payload, names in lenient_and_parsed.items()
        }


def test_payload_not_enclosed_in_braces_is_stored_in_message_field(spark):
    messages_df = create_payload_df(
        spark, ["hello", "[1]", "", "{broken}", "{}\n", None]
    )
    messages_by_mode = {
        mode: [row.message for row in to_records(messages_df, mode=mode).collect()]
        for mode in ("lenient", "json")
    }
    assert messages_by_mode["lenient"] == ["hello", "[1]", "", None, "{}\n", None]
    assert messages_by_mode["json"] == ["hello", "[1]", "", None, None, None]


def test_record_serialises_to_single_line_json_with_ordered_fields(spark):
    payload = '{"name":"Zoë \\"Z\\"",\n"user_id":7}'
    records_df = to_records(create_payload_df(spark, [payload]))
    default_json, full_json = records_df.select(
        record_to_json(records_df), record_to_json(records_df, True, True)
    ).first()
    assert "\n" not in default_json
    assert list(json.loads(default_json).items()) == [
        ("source_type", "kafka"),
        ("user_id", "7"),
        ("name", 'Zoë "Z"'),
        ("raw_message", payload),
    ]
    assert json.loads(full_json)["email"] is None
    assert json.loads(full_json)["msg_ts"] == "2025-03-09T01:30:00.000000"


def test_formatted_line_lists_non_null_fields(spark):
    records_df = to_records(create_payload_df(spark, ['{"name":"100%s","user_id":""}']))
    assert records_df.select(format_record_line(records_df)).first()[0] == (
        "DataRecord{fields={user_id=, name=100%s}, sourceType='kafka', timestamp=1741483800000}"
    )

"""Test job configuration and execution."""

from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from millrace.plans.config import (
    ConfigError,
    Stage,
    bundled_config,
    resolve_plugin_options,
    parse_config,
)
from millrace.plans.job import Job, Mode, Plugins
from millrace.plans.processors import Enrichment
from millrace.plans.sources import kafka
from millrace.queries.expected import with_views
from millrace.queries.orders.streams import order_processing_job
from tests.builders import (
    CollectingSink,
    StreamInputFolder,
    address,
    at,
    frame,
    read_json_lines,
    message,
    collect_sorted_rows,
    user,
)
from tests.compare import assert_matches_sql


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputFolder(spark, tmp_path / "inbox")


def stage(type_name, **options):
    return {"type": type_name, "enabled": True, "config": options}


def make_job(spark, inbox, sinks_by_type=None, **sections):
    plugins = Plugins()
    for name, sink in (sinks_by_type or {}).items():
        plugins.sinks[name] = lambda spark, sink=sink: sink
    source = stage("archive", path=str(inbox.path), extraction="json")
    return Job(spark, parse_config({"source": source, **sections}), plugins)


def test_stages_must_be_explicitly_enabled():
    flags = [
        {},
        {"enabled": False},
        {"enabled": "no"},
        {"enabled": "TRUE"},
        {"enabled": True},
    ]
    processors = [{"type": index, **flag} for index, flag in enumerate(flags)]
    config = parse_config({"source": stage("any"), "processors": processors})
    assert [processor.type for processor in config.processors] == ["3", "4"]


def test_checkpointing_requires_enabled_flag_and_interval():
    def parse_interval(**checkpointing):
        raw_config = {
            "source": stage("any"),
            "pipeline": {"checkpointing": checkpointing},
        }
        return parse_config(raw_config).checkpoint_interval

    assert parse_interval(enabled="true", interval="5000") == timedelta(seconds=5)
    assert parse_interval(enabled=True) is parse_interval(interval=5000) is None


def test_variables_are_substituted_and_source_options_can_be_nested():
    raw_config = {"source": stage("kafka", kafka={"topics": ["${site}-events", "$5"]})}
    assert parse_config(raw_config, site="eu").source.options == {
        "topics": ["eu-events", "$5"]
    }
    with pytest.raises(ConfigError, match="site"):
        parse_config(raw_config)


def test_string_options_are_coerced_and_invalid_integer_uses_default(caplog):
    raw_options = {
        "timeout_seconds": "10",
        "state_retention_minutes": "an hour",
        "enable_partial_enrichment": "False",
        "colour": "red",
    }
    options = resolve_plugin_options(
        Enrichment, Stage("enrichment", raw_options), strict=False
    )
    assert Enrichment(**options) == Enrichment(10, 60, False)
    assert "an hour" in caplog.text and "colour" in caplog.text
    with pytest.raises(ConfigError):
        resolve_plugin_options(
            Enrichment, Stage("enrichment", raw_options), strict=True
        )


def test_comma_separated_list_is_parsed_and_missing_required_option_raises():
    raw_options = {"bootstrap_servers": "broker:9092", "topics": "users, addresses"}
    assert resolve_plugin_options(kafka, Stage("kafka", raw_options), False)[
        "topics"
    ] == ["users", "addresses"]
    with pytest.raises(ConfigError, match="bootstrap_servers"):
        resolve_plugin_options(kafka, Stage("kafka", {"topics": ["users"]}), False)


def test_unknown_source_raises_but_other_unknown_stages_are_skipped(
    spark, inbox, caplog
):
    with pytest.raises(ConfigError, match="pigeon"):
        make_job(spark, inbox, source=stage("pigeon"))
    unknown_stages = {"processors": [stage("polisher")], "sinks": [stage("drain")]}
    make_job(spark, inbox, **unknown_stages)
    assert "polisher" in caplog.text and "drain" in caplog.text
    with pytest.raises(ConfigError, match="polisher"):
        make_job(spark, inbox, pipeline={"strict": True}, **unknown_stages)


@pytest.mark.parametrize(
    ("sections", "prints"),
    [({}, True), ({"sinks": []}, True), ({"sinks": [{"type": "file"}]}, False)],
)
def test_job_prints_to_console_only_when_no_sinks_are_listed(
    spark, inbox, capsys, sections, prints
):
    inbox.add(user(0))
    make_job(spark, inbox, **sections).run()
    assert (
        "DataRecord{fields={entity_type=user, user_id=1}" in capsys.readouterr().out
    ) == prints


def test_job_applies_configured_name_parallelism_and_trigger_interval(
    spark, inbox, tmp_path
):
    shuffle_partitions = []

    def sink(batch_df, batch_id):
        shuffle_partitions.append(
            batch_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )

    checkpointing = {
        "enabled": True,
        "interval": 300,
        "location": str(tmp_path / "saved"),
    }
    pipeline_config = {
        "name": "named-job",
        "parallelism": "3",
        "checkpointing": checkpointing,
    }
    inbox.add(user(0))
    job = make_job(
        spark, inbox, {"probe": sink}, pipeline=pipeline_config, sinks=[stage("probe")]
    )
    query = job.run(Mode.CONTINUOUS)
    try:
        query.processAllAvailable()
        assert (query.isActive, query.name, shuffle_partitions) == (
            True,
            "named-job",
            ["3"],
        )
        assert query._jsq.streamingQuery().trigger().intervalMs() == 300
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert (tmp_path / "saved" / "stream" / "commits" / "0").exists()


def test_stateful_processors_chain_through_stateless_processor(spark, inbox, tmp_path):
    sinks = {
        "out": CollectingSink("msg_ts", "name"),
        "aside": CollectingSink("msg_ts", "reject_reason"),
    }
    checkpointing = {
        "enabled": True,
        "interval": 1,
        "location": str(tmp_path / "saved"),
    }
    sections = {
        "pipeline": {"clock": "record", "checkpointing": checkpointing},
        "processors": [
            stage("user_address_enrichment"),
            stage("data_validator", rules=[{"field": "address_count", "min_value": 1}]),
            stage("deduplication-processor", timeout_minutes=1),
        ],
        "sinks": [stage("out")],
        "rejects": stage("aside"),
    }
    inbox.add(user(0, name="Ann"), address(40), message("noise", 45))
    make_job(spark, inbox, sinks, **sections).run(Mode.AVAILABLE)
    inbox.add(user(3620, name="Bo"))
    make_job(spark, inbox, sinks, **sections).run(Mode.FINAL)
    assert sinks["out"].rows == [(at(100), "Ann"), (at(3680), "Bo")]
    no_address_rejects = [
        (at(time), "address_count:min_value") for time in (0, 30, 3650)
    ]
    assert sinks["aside"].rows == sorted([*no_address_rejects, (at(45), "no_type")])


def test_stateful_processor_accepts_custom_source_without_envelope(spark):
    plugins = Plugins()
    sink = CollectingSink("user_id", "name")
    source_df = frame(
        spark, [("1", "first"), ("1", "second")], "user_id string, name string"
    )
    plugins.sources["rows"] = lambda spark: source_df
    plugins.processors["repeat"] = lambda records, times=1: records.withColumn(
        "name", F.repeat("name", times)
    )
    plugins.sinks["keep"] = lambda spark: sink
    raw_config = {
        "source": stage("rows"),
        "processors": [stage("deduplication-processor"), stage("repeat", times="2")],
        "sinks": [stage("keep")],
    }
    Job(spark, parse_config(raw_config), plugins).run()
    assert sink.rows == [("1", "secondsecond")]
    assert "rows" not in Plugins().sources


def test_enrichment_job_resumes_and_publishes_complete_records(spark, inbox, tmp_path):
    config = bundled_config("user_enrichment", input=inbox.path, output=tmp_path)
    inbox.add(address(20, address_id="b", city="Rome"), message({"name": "keyless"}))
    Job(spark, config).run(Mode.AVAILABLE)
    inbox.add(message({"user_id": 1, "name": "Zoe", "timestamp": 5}))
    inbox.add(address(10, street="1 Main, 2"))
    for _ in range(2):
        Job(spark, config).run(Mode.FINAL)
    assert read_json_lines(tmp_path / "enriched-users") == [
        {
            "source_type": "enriched",
            "user_id": "1",
            "name": "Zoe",
            "timestamp": "5",
            "addresses": [
                {"entity_type": "address", "user_id": "1", "street": "1 Main"},
                {
                    "entity_type": "address",
                    "user_id": "1",
                    "address_id": "b",
                    "city": "Rome",
                },
            ],
            "address_count": 2,
            "enriched_at": "2025-03-09T01:30:30.000000",
            "enrichment_type": "user_with_addresses",
            "processed_by": "user_address_enrichment",
            "original_user_id": "1",
        }
    ]
    (reject,) = read_json_lines(tmp_path / "rejects")
    assert (reject["reject_reason"], reject["raw_message"]) == (
        "no_user_id",
        '{"name": "keyless"}',
    )


def test_late_and_future_dated_messages_give_same_result_after_restart(
    spark, inbox, tmp_path
):
    day = 86_400
    first_batch = [user(0), user(10 * day, "2"), user(365 * day, "misdated")]
    second_batch = [address(20), address(80), user(11 * day, "2"), user(12 * day, "2")]

    def run_job(name, mode):
        config = bundled_config(
            "user_enrichment", input=inbox.path, output=tmp_path / name
        )
        Job(spark, replace(config, parallelism=2)).run(mode)
        return sorted(
            (
                record["user_id"],
                datetime.fromisoformat(record["enriched_at"]),
                record["address_count"],
            )
            for record in read_json_lines(tmp_path / name / "enriched-users")
        )

    inbox.add(*first_batch)
    assert run_job("stopped", Mode.AVAILABLE) == [
        ("1", at(30), 0),
        ("2", at(10 * day + 30), 0),
    ]
    inbox.add(*second_batch)
    expected = [
        ("1", at(80), 2),
        *(("2", at(days * day + 30), 0) for days in (10, 11, 12)),
    ]
    expected.append(("misdated", at(365 * day + 30), 0))
    assert run_job("stopped", Mode.FINAL) == run_job("at once", Mode.FINAL) == expected


def test_late_records_are_rejected_and_counted_when_revision_is_disabled(spark, inbox):
    sinks = {
        "out": CollectingSink("msg_ts"),
        "aside": CollectingSink("msg_ts", "reject_reason"),
    }
    sections = {
        "pipeline": {"clock": "record", "parallelism": 1},
        "processors": [stage("deduplication-processor", timeout_minutes=1)],
    }
    job = make_job(
        spark, inbox, sinks, sinks=[stage("out")], rejects=stage("aside"), **sections
    )
    for time, mode in ((9000, Mode.AVAILABLE), (0, Mode.FINAL)):
        inbox.add(user(time))
        job.run(mode)
    assert (sinks["out"].rows, sinks["aside"].rows) == (
        [(at(9060),)],
        [(at(0), "too_late")],
    )
    assert collect_sorted_rows(job.outcomes(), "outcome", "record_count") == [
        ("accepted", 2),
        ("too_late", 1),
    ]


def test_revision_requires_sinks_that_overwrite_batches(spark, inbox):
    with pytest.raises(ConfigError, match="revised"):
        make_job(spark, inbox, pipeline={"revise": True})


def test_checkpointing_requires_persistent_location(spark, inbox, monkeypatch):
    monkeypatch.setattr(
        "millrace.plans.job.CHECKPOINT_DIR", "spark.setting.that.is.unset"
    )
    with pytest.raises(ConfigError, match="location"):
        make_job(
            spark,
            inbox,
            pipeline={"checkpointing": {"enabled": True, "interval": 5000}},
        )


def test_dropped_records_are_stored_and_counted_by_default(spark, inbox, tmp_path):
    config = bundled_config("user_emissions", input=inbox.path, output=tmp_path)
    for payloads in (
        [None, '{"entity_type":"robot"}'],
        [None, '{"user_id":1,"name":"Ann"}'],
    ):
        inbox.add(*map(message, payloads))
        job = Job(spark, replace(config, parallelism=2))
        job.run(Mode.AVAILABLE)
    assert collect_sorted_rows(
        job.outcomes(), "outcome", "entity_type", "record_count"
    ) == [
        ("accepted", "user", 1),
        ("no_payload", "", 2),
        ("unknown_type", "robot", 1),
    ]
    dropped = read_json_lines(tmp_path / "checkpoint" / "dropped")
    dropped_counts = Counter(
        (record.get("route"), record.get("raw_message")) for record in dropped
    )
    assert dropped_counts == {(None, None): 2, ("robot", '{"entity_type":"robot"}'): 1}


def test_repeated_address_lists_are_compressed_without_truncation(
    spark, inbox, tmp_path
):
    streets = [f"{number} Mill Lane" for number in range(600)]
    inbox.add(
        user(0), *(address(60 + time, street=name) for time, name in enumerate(streets))
    )
    config = bundled_config("user_emissions", input=inbox.path, output=tmp_path)
    Job(spark, replace(config, parallelism=2)).run()

    output_dir = tmp_path / "emissions"
    assert sum(file.stat().st_size for file in output_dir.rglob("part-*")) < 200 * len(
        streets
    )
    street_lists = collect_sorted_rows(
        spark.read.parquet(str(output_dir)), "addresses.street"
    )
    assert street_lists == [
        ([],),
        *((streets[:count],) for count in range(len(streets) + 1)),
    ]


def test_stream_without_envelope_is_debounced_in_read_order(spark, tmp_path):
    plugins = Plugins()
    sink = CollectingSink("user_id", "name")
    source = StreamInputFolder(spark, tmp_path / "rows", "user_id string, name string")
    source.add(("1", "z"), ("1", "last"), ("2", "only"))
    plugins.sources["rows"], plugins.sinks["keep"] = (
        lambda spark: source.stream,
        lambda spark: sink,
    )
    stages = {
        "processors": [stage("deduplication-processor")],
        "sinks": [stage("keep")],
    }
    raw_config = {"pipeline": {"parallelism": 1}, "source": stage("rows"), **stages}
    Job(spark, parse_config(raw_config), plugins).run()
    assert sink.rows == [("1", "last"), ("2", "only")]


def test_every_order_is_published_or_quarantined_once(spark, inbox, tmp_path):
    config = bundled_config("order_processing", input=inbox.path, output=tmp_path)
    for payloads in (
        ['{"order_id":"o-1","price":1.50}', None],
        ['{"order_id":"o","price":1}'],
    ):
        inbox.add(*map(message, payloads))
        Job(spark, config).run(Mode.AVAILABLE)
    (published,) = read_json_lines(tmp_path / "processed-orders")
    assert published["price"] == "1.50"
    assert datetime.fromisoformat(published["processed_time"]).tzinfo is None
    reasons = Counter(
        record["reject_reason"] for record in read_json_lines(tmp_path / "quarantine")
    )
    assert reasons == {"order_id:required,price:required": 1, "order_id:min_length": 1}


def test_job_without_checkpoint_does_not_overwrite_previous_output(
    spark, inbox, tmp_path
):
    inbox.add(user(0))
    for _ in range(2):
        make_job(spark, inbox, sinks=[stage("file", path=str(tmp_path / "out"))]).run()
    assert len(read_json_lines(tmp_path / "out")) == 2


def test_order_job_publishes_exactly_the_valid_orders(spark, tables):
    published_df = order_processing_job(spark, tables)
    assert published_df.filter(
        F.col("processed_time").try_cast("timestamp_ntz").isNull()
    ).isEmpty()
    assert_matches_sql(
        published_df.drop("processed_time"), with_views("FROM valid_orders"), tables
    )

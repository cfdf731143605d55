"""Simple, unoptimized reference implementations used to verify the operators."""

import json
from collections import defaultdict
from datetime import timedelta

from millrace.operators.enrichment import Timing


def _reject_json_constant(constant):
    raise ValueError(constant)


_DECODER = json.JSONDecoder(
    parse_constant=_reject_json_constant, parse_float=str, parse_int=str
)
_JSON_WHITESPACE = " \t\r\n"


def members(payload: str | None) -> dict[str, str] | None:
    """Return each top-level member's raw JSON, or None if the payload is not a valid object."""
    try:
        if not isinstance(_DECODER.decode(payload), dict):
            return None
    except (TypeError, ValueError):
        return None
    raw_members = {}
    remaining = payload.strip(_JSON_WHITESPACE)
    while (remaining := remaining[1:].lstrip(_JSON_WHITESPACE)).startswith('"'):
        name, end = _DECODER.raw_decode(remaining)
        remaining = remaining[end:].lstrip(_JSON_WHITESPACE + ":")
        _, end = _DECODER.raw_decode(remaining)
        raw_members[name], remaining = remaining[:end], remaining[end:].lstrip(
            _JSON_WHITESPACE
        )
    return raw_members


def parse_fields(payload: str | None) -> dict[str, str]:
    """Return the non-null top-level fields, with strings decoded and other values as raw JSON."""
    non_null_fields = {
        name: text for name, text in (members(payload) or {}).items() if text != "null"
    }
    return {
        name: json.loads(text) if text[0] == '"' else text
        for name, text in non_null_fields.items()
    }


def route_by_key(messages) -> dict[str, list[dict]]:
    """Group time-ordered users and addresses by key, adding ``kind``, ``time`` and ``position``."""
    records_by_key = defaultdict(list)
    for *position, time, _, payload in sorted(
        messages, key=lambda row: (row[3], *row[:3])
    ):
        fields = parse_fields(payload)
        fallback_kind = "address" if fields.keys() & {"street", "address_id"} else None
        kind = fields.get(
            "entity_type",
            "user" if fields.keys() & {"email", "name"} else fallback_kind,
        )
        if kind in ("user", "address") and "user_id" in fields:
            record = {**fields, "kind": kind, "time": time, "position": tuple(position)}
            records_by_key[fields["user_id"]].append(record)
    return records_by_key


def emissions(messages, timing: Timing) -> list[tuple]:
    """Return (key, emit time, cause, name, address IDs) per emission, rescanning history for each."""
    results = []
    for key, records in route_by_key(messages).items():
        triggers = [
            (record["time"], index, record["kind"])
            for index, record in enumerate(records)
        ]
        if timing.timeout is not None:
            deadlines = {
                time + timing.timeout for time, _, kind in triggers if kind == "user"
            }
            triggers += [(time, len(records), "timer") for time in deadlines]
        candidates = []
        for time, index, cause in sorted(triggers):
            records_with_age = (
                (time - record["time"], record) for record in records[: index + 1]
            )
            unexpired_records = [
                record
                for age, record in records_with_age
                if timedelta(0) <= age < timing.retention
            ]
            users = [record for record in unexpired_records if record["kind"] == "user"]
            address_ids = [
                record.get("address_id")
                for record in unexpired_records
                if record["kind"] == "address"
            ]
            if users:
                candidates.append(
                    (key, time + timing.hold, cause, users[-1].get("name"), address_ids)
                )
        for emission, next_emission in zip(candidates, [*candidates[1:], None]):
            if (
                timing.quiet is None
                or not next_emission
                or next_emission[1] - emission[1] > timing.quiet
            ):
                results.append(emission)
    return results


def split_into_bursts(records: list[dict], max_gap: timedelta) -> list[list[dict]]:
    """Split one key's time-ordered records into bursts at gaps longer than ``max_gap``."""
    bursts = []
    for record in records:
        if not bursts or record["time"] - bursts[-1][-1]["time"] > max_gap:
            bursts.append([])
        bursts[-1].append(record)
    return bursts

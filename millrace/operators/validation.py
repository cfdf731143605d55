"""Validate records against configured rules."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.casts import cast_string, is_at_least
from millrace.operators.rejects import mark_rejects
from millrace.operators.reuse import quoted


@dataclass(frozen=True)
class ValidationRule:
    """Constraints on a single field. Bounds are inclusive; a null can only fail ``required``."""

    field: str
    required: bool = False
    min_length: int | None = None
    min_value: float | None = None

    def checks(self) -> dict[str, Column]:
        """Return the failure condition for each configured check, keyed by check name."""
        text = cast_string(quoted(self.field))
        failure_conditions = {}
        if self.required:
            failure_conditions["required"] = text.isNull()
        if self.min_length is not None:
            failure_conditions["min_length"] = F.length(text) < self.min_length
        if self.min_value is not None:
            failure_conditions["min_value"] = text.isNotNull() & ~is_at_least(
                text, self.min_value
            )
        return failure_conditions


def parse_rules(entries: Iterable[Mapping[str, object]]) -> list[ValidationRule]:
    """Parse rules from config entries. Numbers and booleans may be given as strings."""
    converters = {
        "field": str,
        "required": lambda flag: str(flag).lower() == "true",
        "min_length": int,
        "min_value": float,
    }
    rules = []
    for entry in entries:
        if unknown_keys := entry.keys() - converters.keys():
            raise ValueError(
                f"Unknown checks {sorted(unknown_keys)} in rule {dict(entry)}"
            )
        rules.append(
            ValidationRule(
                **{name: converters[name](value) for name, value in entry.items()}
            )
        )
    return rules


def validate(records: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Flag records that violate a rule, with reasons like ``id:min_length,price:required``."""
    reject_reasons = [
        F.when(is_violated, f"{rule.field}:{check_name}")
        for rule in rules
        for check_name, is_violated in rule.checks().items()
    ]
    return mark_rejects(records, F.nullif(F.concat_ws(",", *reject_reasons), F.lit("")))


def find_violations(records: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Return one row per failed check, adding ``field_name``, ``rule_name`` and ``field_value``."""
    check_results = [
        F.struct(
            F.lit(rule.field).alias("field_name"),
            F.when(is_violated, check_name).alias("rule_name"),
            cast_string(quoted(rule.field)).alias("field_value"),
        )
        for rule in rules
        for check_name, is_violated in rule.checks().items()
    ]
    result_schema = (
        "array<struct<field_name:string,rule_name:string,field_value:string>>"
    )
    exploded = records.select(
        "*", F.inline(F.array(*check_results).cast(result_schema))
    )
    return exploded.filter(F.col("rule_name").isNotNull())

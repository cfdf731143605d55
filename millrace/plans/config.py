"""Load and parse job configurations."""

import inspect
import logging
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from importlib import resources
from pathlib import Path

import yaml

log = logging.getLogger(__name__)


class ConfigError(ValueError):
    """Raised when a job configuration is invalid."""


@dataclass(frozen=True)
class Stage:
    """The plugin type and options for a source, processor or sink."""

    type: str
    options: Mapping[str, object] = field(default_factory=dict)


@dataclass(frozen=True)
class JobConfig:
    """A parsed job configuration, containing only the enabled stages.

    Recoverable problems, such as an unknown processor or a malformed number, are logged and
    ignored. With ``strict``, they raise ``ConfigError`` instead.
    """

    source: Stage
    processors: tuple[Stage, ...] = ()
    sinks: tuple[Stage, ...] = (Stage("console"),)
    rejects: Stage | None = None
    name: str = "job"
    parallelism: int | None = None
    checkpoint_interval: timedelta | None = None
    checkpoint_location: str | None = None
    clock: str = "wall"
    lateness: timedelta = timedelta(0)
    revise: bool = False
    strict: bool = False


def load_config(path: str, /, **variables: object) -> JobConfig:
    """Load a YAML or JSON config file, substituting ``${name}`` placeholders from ``variables``."""
    try:
        raw_config = yaml.safe_load(Path(path).read_text(encoding="utf-8"))
    except (OSError, yaml.YAMLError) as error:
        raise ConfigError(f"Cannot read {path}: {error}") from error
    return parse_config(raw_config, **variables)


def bundled_config(name: str, /, **variables: object) -> JobConfig:
    """Load a configuration bundled with the package, such as ``topic_relay``."""
    with resources.as_file(
        resources.files(__package__) / "jobs" / f"{name}.yaml"
    ) as path:
        return load_config(str(path), **variables)


def parse_config(raw_config: Mapping[str, object], /, **variables: object) -> JobConfig:
    """Build a ``JobConfig`` from deserialized YAML or JSON."""
    raw_config = _substitute_variables(raw_config, variables)
    if not isinstance(raw_config, Mapping) or not raw_config.get("source"):
        raise ConfigError("A job needs a source")
    pipeline = raw_config.get("pipeline") or {}
    checkpointing = pipeline.get("checkpointing") or {}
    strict = parse_bool(pipeline.get("strict"))
    interval_ms = parse_int(checkpointing.get("interval"), None, strict)
    checkpoint_enabled = (
        parse_bool(checkpointing.get("enabled")) and interval_ms is not None
    )
    clock = pipeline.get("clock", JobConfig.clock)
    if clock not in ("wall", "record"):
        raise ConfigError(f"Unknown clock {clock!r}; use 'wall' or 'record'")

    # Source options may be nested one level deeper, under the source type.
    source = _parse_stage(raw_config["source"])
    if isinstance(nested_options := source.options.get(source.type), Mapping):
        source = Stage(source.type, nested_options)
    return JobConfig(
        source=source,
        processors=_parse_enabled_stages(raw_config.get("processors")),
        sinks=(
            _parse_enabled_stages(raw_config["sinks"])
            if raw_config.get("sinks")
            else JobConfig.sinks
        ),
        rejects=(
            _parse_stage(raw_config["rejects"]) if raw_config.get("rejects") else None
        ),
        name=str(pipeline.get("name", JobConfig.name)),
        parallelism=parse_int(pipeline.get("parallelism"), None, strict),
        checkpoint_interval=(
            timedelta(milliseconds=interval_ms) if checkpoint_enabled else None
        ),
        checkpoint_location=checkpointing.get("location"),
        clock=clock,
        lateness=timedelta(
            seconds=parse_int(pipeline.get("lateness_seconds"), 0, strict)
        ),
        revise=parse_bool(pipeline.get("revise")),
        strict=strict,
    )


def resolve_plugin_options(
    plugin: Callable, stage: Stage, strict: bool
) -> dict[str, object]:
    """Validate a stage's options and convert them to keyword arguments for its plugin."""
    parameters = dict(inspect.signature(plugin, eval_str=True).parameters)
    if not inspect.isclass(plugin):
        # A function plugin's first parameter is the SparkSession or input DataFrame, not an option.
        del parameters[next(iter(parameters))]
    accepts_kwargs = any(
        param.kind is param.VAR_KEYWORD for param in parameters.values()
    )

    kwargs = {}
    for name, raw_value in stage.options.items():
        if name not in parameters and not accepts_kwargs:
            report(f"Ignoring unknown option {name!r} of {stage.type}", strict)
        elif (
            value := _coerce_option(raw_value, parameters.get(name), strict)
        ) is not None:
            kwargs[name] = value
    try:
        inspect.Signature(list(parameters.values())).bind(**kwargs)
    except TypeError as error:
        raise ConfigError(f"{stage.type}: {error}") from error
    return kwargs


def parse_bool(value: object) -> bool:
    """Return whether the value is ``True`` or the case-insensitive string ``"true"``."""
    return str(value).lower() == "true"


def parse_int(value: object, default: int | None, strict: bool = False) -> int | None:
    """Parse an integer, falling back to ``default``. Malformed values raise in strict mode."""
    if value is None:
        return default
    try:
        return int(str(value))
    except ValueError:
        report(
            f"Using the default in place of {value!r}, which is not an integer", strict
        )
        return default


def report(message: str, strict: bool) -> None:
    """Log a warning for a recoverable problem, or raise ``ConfigError`` in strict mode."""
    if strict:
        raise ConfigError(message)
    log.warning(message)


def _coerce_option(
    value: object, parameter: inspect.Parameter | None, strict: bool
) -> object:
    """Coerce a value to the parameter's type, or return ``None`` if the default should apply."""
    if value is None or parameter is None:
        return value
    if parameter.annotation is bool or isinstance(parameter.default, bool):
        return parse_bool(value)
    if parameter.annotation in (int, int | None) or isinstance(parameter.default, int):
        return parse_int(value, None, strict)
    if parameter.annotation in (Sequence[str], Sequence[str] | None) and isinstance(
        value, str
    ):
        return [item.strip() for item in value.split(",")]
    return value


def _parse_stage(entry: Mapping[str, object]) -> Stage:
    return Stage(str(entry.get("type")), entry.get("config") or {})


def _parse_enabled_stages(
    entries: list[Mapping[str, object]] | None,
) -> tuple[Stage, ...]:
    return tuple(
        _parse_stage(entry)
        for entry in entries or ()
        if parse_bool(entry.get("enabled"))
    )


def _substitute_variables(node: object, variables: Mapping[str, object]) -> object:
    if isinstance(node, Mapping):
        return {
            name: _substitute_variables(value, variables)
            for name, value in node.items()
        }
    if isinstance(node, list):
        return [_substitute_variables(value, variables) for value in node]
    if not isinstance(node, str):
        return node

    def resolve_variable(match: re.Match) -> str:
        if match[1] not in variables:
            raise ConfigError(f"No value was given for {match[0]}")
        return str(variables[match[1]])

    return re.sub(r"\$\{(\w+)\}", resolve_variable, node)

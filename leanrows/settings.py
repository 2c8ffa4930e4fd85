"""Job settings, their defaults, and loading them from a TOML, JSON or YAML file."""

import json
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, fields
from pathlib import Path

from leanrows.operators.narrowing import NarrowingConfig
from leanrows.operators.rolling import DEFAULT_WINDOW
from leanrows.sources.csv_writer import ROWS_PER_FILE
from leanrows.sources.synthetic import DEFAULT_PARTITIONS, DEFAULT_SEED


@dataclass(frozen=True)
class Settings:
    """Everything a job can be told. ``configs/default.toml`` explains each value."""

    preset: str = "compact"
    input_path: str | None = None
    n_rows: int = 50_000_000
    seed: int = DEFAULT_SEED
    n_partitions: int = DEFAULT_PARTITIONS
    window: int = DEFAULT_WINDOW

    n_rows_small: int = 10_000_000
    n_rows_medium: int = 25_000_000
    n_rows_large: int = 50_000_000
    benchmark_dir: str | None = None

    narrowing: NarrowingConfig = NarrowingConfig()
    chunksize: int = ROWS_PER_FILE

    output_dir: str = "outputs"
    save_report: bool = True
    save_results: bool = True


# Allowed keys per config section. Each key sets the field of the same name unless overridden below.
_SECTIONS = {
    "pipeline": ("preset", "input_path", "n_rows", "seed", "n_partitions", "window"),
    "benchmark": ("n_rows_small", "n_rows_medium", "n_rows_large", "output_dir"),
    "optimization": tuple(field.name for field in fields(NarrowingConfig)),
    "chunked_io": ("chunksize",),
    "output": ("output_dir", "save_report", "save_results"),
}
_FIELD_NAME_OVERRIDES = {("benchmark", "output_dir"): "benchmark_dir"}
_FIELD_TYPES = {
    field.name: field.type for field in (*fields(Settings), *fields(NarrowingConfig))
}


def load_settings(path: str | Path | None = None, **overrides: object) -> Settings:
    """Load settings, applying the optional config file and then non-``None`` ``overrides`` over the defaults."""
    values = _validate_config(_read_config(Path(path))) if path else {}
    values.update(
        {name: value for name, value in overrides.items() if value is not None}
    )
    narrowing_options = {
        name: values.pop(name) for name in _SECTIONS["optimization"] if name in values
    }
    return Settings(**{"narrowing": NarrowingConfig(**narrowing_options), **values})


def _read_config(path: Path) -> Mapping:
    text = path.read_text(encoding="utf-8")
    if path.suffix == ".toml":
        return tomllib.loads(text)
    if path.suffix == ".json":
        return json.loads(text)
    if path.suffix in (".yaml", ".yml"):
        try:
            import yaml
        except ImportError as error:
            raise ValueError(
                f"reading {path} needs PyYAML; install it or use TOML or JSON"
            ) from error
        return yaml.safe_load(text) or {}
    raise ValueError(f"{path} is not a .toml, .json or .yaml file")


def _validate_config(config: Mapping) -> dict[str, object]:
    values = {}
    for section, entries in config.items():
        if section not in _SECTIONS or not isinstance(entries, Mapping):
            raise ValueError(
                f"unknown config section {section!r}; the sections are {', '.join(_SECTIONS)}"
            )
        for key, value in entries.items():
            if key not in _SECTIONS[section]:
                raise ValueError(
                    f"unknown setting {section}.{key}; choose from {', '.join(_SECTIONS[section])}"
                )
            field_name = _FIELD_NAME_OVERRIDES.get((section, key), key)
            expected_type = _FIELD_TYPES[field_name]
            if not isinstance(value, expected_type) or (
                isinstance(value, bool) and expected_type is not bool
            ):
                raise ValueError(f"{section}.{key} cannot be {value!r}")
            values[field_name] = value
    return values

"""Producer and analyzer settings, loaded from TOML files. Boolean flags default to false."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import MISSING, dataclass, field, fields
from importlib import resources
from pathlib import Path
from typing import ClassVar, Self

from moodline.sources.feed import FEED_FORMATS
from moodline.sources.topics import EARLIEST, LATEST

BY_ARRIVAL = "arrival"
BY_OFFSET = "offset"


class SettingsError(ValueError):
    """Raised when a setting is missing, unknown or invalid."""


@dataclass(frozen=True, kw_only=True)
class ProgramSettings:
    """Settings shared by the producer and analyzer. Each is documented in `moodline/conf`."""

    DEFAULT_FILE: ClassVar[str]

    source: str
    checkpoint: str
    source_options: Mapping[str, str] = field(default_factory=dict)
    batch_interval: float = 2
    app_name: str = "moodline"
    master: str | None = None

    @classmethod
    def load(cls, path: str | None = None, **overrides: object) -> Self:
        """Read the file at `path`, or the packaged default file, and apply the overrides."""
        file = (
            Path(path)
            if path
            else resources.files("moodline") / "conf" / cls.DEFAULT_FILE
        )
        values = tomllib.loads(file.read_text(encoding="utf-8")) | overrides
        if unknown := values.keys() - {setting.name for setting in fields(cls)}:
            raise SettingsError(
                f"unknown settings in {file}: {', '.join(sorted(unknown))}"
            )
        required = {
            s.name for s in fields(cls) if s.default is s.default_factory is MISSING
        }
        if missing := required - values.keys():
            raise SettingsError(
                f"missing settings in {file}: {', '.join(sorted(missing))}"
            )
        return cls(**values)

    def __post_init__(self) -> None:
        for setting in fields(self):
            if isinstance(setting.default, bool):
                self._require_choice(setting.name, True, False)
        if not isinstance(self.batch_interval, int | float) or self.batch_interval < 0:
            raise SettingsError("batch_interval must be a number of seconds")

    def _require_choice(self, name: str, *choices: object) -> None:
        if getattr(self, name) not in choices:
            raise SettingsError(
                f"{name} must be one of: {', '.join(map(str, choices)).lower()}"
            )

    def _require_target(self, flag: str, target: str) -> None:
        if getattr(self, flag) and not getattr(self, target):
            raise SettingsError(f"{flag} is on, but {target} is not set")


@dataclass(frozen=True, kw_only=True)
class AnalyzerSettings(ProgramSettings):
    DEFAULT_FILE: ClassVar[str] = "analyzer.toml"

    topics: str | None = None
    start_position: str = LATEST
    word_lists: str | None = None
    print_results: bool = False
    persist: bool = False
    table: str | None = None
    newest_by: str = BY_ARRIVAL
    write_log: bool = False
    log: str | None = None
    write_quarantine: bool = False
    quarantine: str | None = None
    forward: bool = False
    forward_format: str | None = None
    forward_options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        super().__post_init__()
        self._require_choice("start_position", LATEST, EARLIEST)
        self._require_choice("newest_by", BY_ARRIVAL, BY_OFFSET)
        self._require_target("persist", "table")
        self._require_target("write_log", "log")
        self._require_target("write_quarantine", "quarantine")
        self._require_target("forward", "forward_format")

    @property
    def outputs_on(self) -> int:
        flags = (
            self.print_results,
            self.persist,
            self.write_log,
            self.write_quarantine,
        )
        return sum(flags) + self.forward


@dataclass(frozen=True, kw_only=True)
class ProducerSettings(ProgramSettings):
    DEFAULT_FILE: ClassVar[str] = "producer.toml"

    source_format: str = "text"
    keywords: str | None = None
    keyword_table: str | None = None
    print_statuses: bool = False
    display_log: str | None = None
    publish: bool = False
    target: str | None = None
    target_options: Mapping[str, str] = field(default_factory=dict)
    topic: str | None = None

    def __post_init__(self) -> None:
        super().__post_init__()
        self._require_choice("source_format", *FEED_FORMATS)
        self._require_target("publish", "target")
        self._require_target("publish", "topic")
        if not (self.keywords or self.keyword_table):
            raise SettingsError("set keywords or keyword_table")

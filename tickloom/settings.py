"""Deployment settings, with defaults tuned for a feed polled once a minute."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, fields, replace
from datetime import timedelta

BENCHMARK_PAIR = "XBTUSD"


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class AlertSettings:
    """Thresholds and lookback window for price alerts.

    Each tick is compared with the price closest to ``lookback_minutes`` earlier. The reference
    price may be up to ``early_slack_minutes`` newer or ``max_gap_minutes`` older than that target.
    If it is more than ``gap_slack_minutes`` older, the comparison is flagged as spanning a gap. A
    change that meets both thresholds is classified as a drop.
    """

    drop_threshold: float = -1.0
    spike_threshold: float = 1.0
    lookback_minutes: int = 30
    max_gap_minutes: int = 120
    early_slack_minutes: int = 2
    gap_slack_minutes: int = 5

    def __post_init__(self) -> None:
        _require(
            self.early_slack_minutes >= 0, "early_slack_minutes must not be negative"
        )


@dataclass(frozen=True)
class CandleSettings:
    """The candle interval and the number of candles before the latest that a refresh recomputes."""

    interval_minutes: int = 30
    reread_intervals: int = 2

    def __post_init__(self) -> None:
        _require(self.interval_minutes > 0, "interval_minutes must be positive")
        _require(self.reread_intervals >= 0, "reread_intervals must not be negative")


@dataclass(frozen=True)
class IndexSettings:
    """Source pairs for the ``btc_`` and ``eth_`` columns, and the tolerance for matching ticks."""

    btc_pair: str = "XBTUSD"
    eth_pair: str = "ETHUSD"
    tolerance_seconds: int = 30
    base_value: float = 100.0

    def __post_init__(self) -> None:
        _require(self.tolerance_seconds >= 0, "tolerance_seconds must not be negative")


@dataclass(frozen=True)
class BronzeSettings:
    """File selection and compaction settings for the bronze layer.

    The default pattern matches completed uploads and the output of the landing and compaction jobs.
    Each file is read only once, so it must be complete by the time its name matches the pattern.
    """

    file_pattern: str = "{*.jsonl,part-*.txt}"
    compacted_file_bytes: int = 256 * 1024 * 1024


@dataclass(frozen=True)
class RefreshSettings:
    """Run boundary handling for incremental refreshes. The defaults read the least data.

    ``link_runs`` measures a pair's first gap in a run from its last stored tick. ``full_lookback``
    lets re-evaluated alerts use prices from before the cutoff, and retracts alerts that no longer
    apply. ``lateness_minutes`` lets every table accept ticks that far behind its high-water mark; a
    nonzero value implies both other options. ``threads`` is the number of concurrent table writes.
    """

    lateness_minutes: int = 0
    link_runs: bool = False
    full_lookback: bool = False
    threads: int = 4

    def __post_init__(self) -> None:
        _require(self.lateness_minutes >= 0, "lateness_minutes must not be negative")
        _require(self.threads > 0, "threads must be positive")

    @property
    def lateness(self) -> timedelta:
        return timedelta(minutes=self.lateness_minutes)


@dataclass(frozen=True)
class QualitySettings:
    """Constraints checked by the column tests between layers.

    With ``strict_casts``, an unparseable number fails the build instead of becoming null.
    """

    required_silver_columns: tuple[str, ...] = (
        "pair",
        "price",
        "ingested_at",
        "event_date",
    )
    accepted_pairs: tuple[str, ...] = ("XBTUSD", "ETHUSD")
    accepted_alert_types: tuple[str, ...] = ("DROP", "SPIKE")
    strict_casts: bool = False


@dataclass(frozen=True)
class StreamSettings:
    """Trigger and lateness settings for the streaming jobs.

    A job flushes every ``flush_seconds``; with ``until_idle`` it processes all available data and
    stops. ``allowed_lateness_minutes`` is the threshold that separates late from on-time ticks.
    """

    flush_seconds: int = 30
    until_idle: bool = False
    allowed_lateness_minutes: int = 60

    def __post_init__(self) -> None:
        _require(self.flush_seconds > 0, "flush_seconds must be positive")


@dataclass(frozen=True)
class Settings:
    """All deployment settings. Each field corresponds to a section of the settings file."""

    alerts: AlertSettings = AlertSettings()
    candles: CandleSettings = CandleSettings()
    index: IndexSettings = IndexSettings()
    bronze: BronzeSettings = BronzeSettings()
    refresh: RefreshSettings = RefreshSettings()
    quality: QualitySettings = QualitySettings()
    stream: StreamSettings = StreamSettings()

    @classmethod
    def from_toml(cls, text: str) -> Settings:
        """Parse settings from TOML text, using defaults for omitted values."""
        sections = {section.name: section.default for section in fields(cls)}
        for name, values in tomllib.loads(text).items():
            _require(name in sections, f"unknown settings section [{name}]")
            unknown_keys = set(values) - {
                option.name for option in fields(sections[name])
            }
            _require(
                not unknown_keys,
                f"unknown settings in [{name}]: {sorted(unknown_keys)}",
            )
            overrides = {
                k: tuple(v) if isinstance(v, list) else v for k, v in values.items()
            }
            sections[name] = replace(sections[name], **overrides)
        return cls(**sections)

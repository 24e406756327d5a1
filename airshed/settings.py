"""Tunable parameters for the analytics and alerting jobs."""

from dataclasses import dataclass, fields


@dataclass(frozen=True)
class Settings:
    """Settings shared by batch and streaming jobs.

    Attributes:
        window_size: Number of most recent readings in each city's rolling window.
        anomaly_multiplier: An AQI above this multiple of its rolling average is flagged as an anomaly.
        min_cities: Minimum number of reporting cities required for a network report.
        cooldown_seconds: How long an unchanged alert is suppressed before it is raised again.
    """

    window_size: int = 10
    anomaly_multiplier: float = 1.3
    min_cities: int = 3
    cooldown_seconds: int = 600

    def __post_init__(self) -> None:
        for field in fields(self):
            if not getattr(self, field.name) > 0:
                raise ValueError(f"{field.name} must be positive")


DEFAULTS = Settings()

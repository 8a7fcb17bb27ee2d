"""Detector parameters.

One frozen object carries every threshold and time setting, so a batch job, a
stream and a backfill that share a settings object judge traffic identically.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from decimal import Decimal


@dataclass(frozen=True)
class DetectorSettings:
    # Sliding windows: length, slide and how far event time may lag the newest event.
    """Window, rule, statistics and forest parameters shared by batch and stream jobs."""
    window: str = "60 seconds"
    slide: str = "10 seconds"
    watermark_delay: str = "10 minutes"
    rate_bucket: str = "10 seconds"

    # Rule thresholds. Every comparison is strict (>). The counts are per window,
    # not rescaled to a minute when the window length changes.
    flood_requests: int = 100
    failed_logins: int = 10
    abuse_hits: int = 50
    abuse_latency_ms: int = 1000
    error_rate: Decimal = Decimal("0.20")
    error_min_requests: int = 10
    payload_bytes: int = 10_485_760

    # Rule score written on alerts, and the score given to quiet windows.
    attack_score: float = 0.95
    quiet_score: float = 0.05

    # Statistical baseline.
    z_multiplier: float = 3.0
    z_samples: int = 30

    # Isolation forest.
    contamination: float = 0.05
    n_trees: int = 100
    tree_sample: int = 256
    max_depth: int = 8
    seed: int = 42
    anomaly_cut: float = 0.65

    def with_(self, **changes) -> "DetectorSettings":
        """A copy with some parameters changed."""
        return replace(self, **changes)

    @property
    def window_seconds(self) -> int:
        return _seconds(self.window)

    @property
    def slide_seconds(self) -> int:
        return _seconds(self.slide)

    @property
    def rate_bucket_seconds(self) -> int:
        return _seconds(self.rate_bucket)


DEFAULTS = DetectorSettings()


_UNITS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def _seconds(text: str) -> int:
    amount, unit = text.split()
    unit = unit.lower().rstrip("s")
    return int(amount) * _UNITS[unit]

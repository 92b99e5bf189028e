"""Parameters of a link-delay analysis."""

from __future__ import annotations

from dataclasses import dataclass, replace

SECONDS_PER_DAY = 86400

# z for a two-sided 95% normal interval, as used by the Wilson score interval.
Z_95 = 1.959963984540054


@dataclass(frozen=True)
class DetectionParams:
    """Analysis period, bin width and detector constants.

    Bins start at ``start, start + window, ...`` strictly below ``end``; each
    covers ``[bin, bin + window)`` and the last one is not clipped at ``end``.
    """

    start: int
    end: int
    window: int
    min_samples: int = 4
    z: float = Z_95
    warmup: int = 3
    alpha: float = 0.01
    min_shift_ms: float = 1.0

    def __post_init__(self) -> None:
        if self.window is None or int(self.window) <= 0:
            raise ValueError(f"bin width must be positive, got {self.window!r}")
        if self.start is None or self.end is None:
            raise ValueError("start and end are required")
        if not 0.0 < self.alpha < 1.0:
            raise ValueError(f"alpha must lie in (0, 1), got {self.alpha!r}")

    @property
    def has_bins(self) -> bool:
        return self.end > self.start

    @property
    def last_bin(self) -> int:
        """Start of the last bin: the largest ``start + j * window`` below ``end``."""
        return self.start + ((self.end - 1 - self.start) // self.window) * self.window

    @property
    def period_end(self) -> int:
        """Exclusive upper time bound of the last bin."""
        return self.last_bin + self.window

    def with_(self, **changes) -> "DetectionParams":
        return replace(self, **changes)

"""Analysis settings, their defaults and validation helpers."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

TIMEFRAMES = ("daily", "weekly", "monthly")
PERIODS = ("weekly", "monthly", "yearly")

DEFAULT_START = date(2020, 1, 1)
DEFAULT_END = date(2023, 12, 31)

MIN_WINDOW = 5
DEFAULT_WINDOW = 20
MAX_WINDOW = 50


def require_choice(name: str, value: str, choices: Collection[str]) -> None:
    if value not in choices:
        raise ValueError(f"{name} must be one of {', '.join(choices)}; got {value!r}")


def require_positive(name: str, value: float) -> None:
    if value <= 0:
        raise ValueError(f"{name} must be positive; got {value}")


def require_non_negative(name: str, value: float) -> None:
    if value < 0:
        raise ValueError(f"{name} must not be negative; got {value}")


def require_date_range(start: date, end: date) -> None:
    if start >= end:
        raise ValueError(f"start must be before end; got {start} and {end}")


@dataclass(frozen=True)
class AnalysisSettings:
    """Parameters for an analysis, validated on construction before any data is read.

    ``end`` is exclusive. ``min_volume`` applies to the ranking only, ``timeframe`` is the
    candle size and ``window_size`` is the number of preceding bars in the moving average.
    """

    start: date = DEFAULT_START
    end: date = DEFAULT_END
    min_volume: int = 0
    timeframe: str = "daily"
    return_period: str = "weekly"
    window_size: int = DEFAULT_WINDOW

    def __post_init__(self) -> None:
        require_date_range(self.start, self.end)
        require_non_negative("min_volume", self.min_volume)
        require_choice("timeframe", self.timeframe, TIMEFRAMES)
        require_choice("return_period", self.return_period, PERIODS)
        if not MIN_WINDOW <= self.window_size <= MAX_WINDOW:
            raise ValueError(
                f"window_size must be from {MIN_WINDOW} to {MAX_WINDOW}; got {self.window_size}"
            )


DEFAULT_SETTINGS = AnalysisSettings()

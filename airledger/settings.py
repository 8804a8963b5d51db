"""Settings shared by all jobs in a run."""

from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class RunSettings:
    """The run date, the correction window for legs, and the creator id for new entries.

    The run date is an explicit value and is never read from the clock, so runs are reproducible.
    Scheduled runs pass their own date; the CLI passes the current date.
    """

    run_date: date = date(2025, 3, 20)
    lag_days: int = 8
    creator_id: int = 41

    def __post_init__(self) -> None:
        if self.lag_days < 0:
            raise ValueError(f"lag_days must not be negative, got {self.lag_days}")

    @property
    def cutoff(self) -> date:
        """The exclusive cutoff date for settled legs, which crews have had time to correct."""
        return self.run_date - timedelta(days=self.lag_days)


DEFAULT_SETTINGS = RunSettings()

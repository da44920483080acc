"""API rate and pagination limits, used as defaults by every job."""

from dataclasses import dataclass

SECONDS_PER_DAY = 86_400

# Maximum number of activities per listing page.
PAGE_SIZE = 200

# Fetch-by-ID requests per account per run: one window's quota minus the listing request.
RUN_BUDGET = 99


@dataclass(frozen=True)
class Quota:
    """Per-account request limits for each clock-aligned window and each UTC day."""

    per_window: int = 100
    per_day: int = 1_000
    window_seconds: int = 15 * 60

    def __post_init__(self) -> None:
        if min(self.per_window, self.per_day, self.window_seconds) < 1:
            raise ValueError("quotas and the window length must be positive")
        if SECONDS_PER_DAY % self.window_seconds:
            raise ValueError("a day must hold a whole number of quota windows")

    @property
    def windows_per_day(self) -> int:
        return SECONDS_PER_DAY // self.window_seconds

    @property
    def window(self) -> str:
        """The window duration as a Spark interval string."""
        return f"{self.window_seconds} seconds"

    @property
    def runs_per_day(self) -> int:
        """The maximum number of runs per day if each uses a full window's quota."""
        return max(1, min(self.per_day // self.per_window, self.windows_per_day))


DEFAULT_QUOTA = Quota()

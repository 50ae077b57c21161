"""Column names and forecasting periods that describe a panel dataset to the operators."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Window, WindowSpec


@dataclass(frozen=True)
class PanelSpec:
    """Describes a long-format table of daily time series.

    Attributes:
        keys: Columns that identify a series; empty for a table that holds a single series.
        time: The date column.
        target: The measure to forecast.
        horizon: Forecast horizon in days, which is also the minimum lag that a feature may use.
        season: Length of the seasonal cycle in days.
    """

    keys: tuple[str, ...] = ("store_nbr", "family")
    time: str = "date"
    target: str = "sales"
    horizon: int = 16
    season: int = 7

    def __post_init__(self) -> None:
        if self.horizon < 1 or self.season < 2:
            raise ValueError(
                "the horizon must be at least 1 day and the season at least 2 days"
            )

    @property
    def row_key(self) -> list[str]:
        """Columns that uniquely identify a row."""
        return [self.time, *self.keys]

    @property
    def log_target(self) -> str:
        """Name of the column that holds ln(1 + target)."""
        return f"{self.target}_log1p"

    def by(self, *keys: str) -> PanelSpec:
        """Return a copy of this spec with different series keys, e.g. for store totals."""
        return replace(self, keys=keys)

    def timeline(self) -> WindowSpec:
        """Return a window partitioned by series and ordered by date. Partitions are bounded at one row per day."""
        return Window.partitionBy(*self.keys).orderBy(self.time)

    def whole_series(self) -> WindowSpec:
        """Return an unbounded frame over each series, built on ``timeline`` so that both share one window pass."""
        return self.timeline().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )


SALES = PanelSpec()

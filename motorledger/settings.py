"""Run parameters, shared by all jobs in a run to keep their output tables consistent."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class Settings:
    """Reporting parameters for a run.

    Attributes:
        as_of: The reporting date. Never read from the system clock, so reruns are deterministic.
        periods: First days of the months whose monthly files are used, or None for all of them.
            Yearly files are always used.
        lookback_days: The recent-sales window starts in the month this many days before ``as_of``.
        market_classes: The classes that make up the market: passenger and utility vehicles.
        watched_brands: The brands that are reported by model line.
        network_brand: The brand whose dealer network delivers the sales records.
        legacy: Apply the legacy rules, which miscount some vehicles, instead of the corrected
            ones. ``motorledger.jobs.migration`` lists the differences.
        legacy_sales_year: The year that the legacy rules take recent sales from, regardless of
            ``as_of``.
        yearly_name: The file name or prefix of the yearly registration workbooks. Their rows
            are on the first sheet.
        file_year: The year to assume for file names without one, like ``28-Feb.xlsx``. Defaults to
            the latest year in which that month starts on or before ``as_of``.
    """

    as_of: date = date(2022, 6, 15)
    periods: tuple[date, ...] | None = None
    lookback_days: int = 30
    market_classes: tuple[str, ...] = ("VP", "VU")
    watched_brands: tuple[str, ...] = ("KIA", "NISSAN", "RENAULT")
    network_brand: str = "RENAULT"
    legacy: bool = False
    legacy_sales_year: int = 2022
    yearly_name: str = "registros"
    file_year: int | None = None

    def __post_init__(self) -> None:
        if any(period.day != 1 for period in self.periods or ()):
            raise ValueError("periods must be first days of months")

    @property
    def cutoff(self) -> date:
        """The lookback date. The recent-sales window starts in its month."""
        return self.as_of - timedelta(days=self.lookback_days)

    @property
    def last_file_month(self) -> date:
        """The last month of the 12-month window used to resolve file names without a year."""
        return (
            date(self.file_year, 12, 1) if self.file_year else self.as_of.replace(day=1)
        )


DEFAULT_SETTINGS = Settings(file_year=2022)

"""Default business thresholds and reference dates, which can be overridden through job parameters."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal


@dataclass(frozen=True)
class Thresholds:
    """The bank's thresholds for risk scores, amounts and business hours."""

    critical_score: Decimal = Decimal("0.90")
    high_score: Decimal = Decimal("0.70")
    medium_score: Decimal = Decimal("0.40")
    large_amount: Decimal = Decimal("5000")
    international_amount: Decimal = Decimal("3000")
    implausible_amount: Decimal = Decimal("1000000")
    opening_hour: int = 6
    closing_hour: int = 23
    alert_score: Decimal = Decimal("0.85")
    alert_amount: Decimal = Decimal("5000")
    alert_score_if_large: Decimal = Decimal("0.60")

    def __post_init__(self) -> None:
        if not 0 <= self.medium_score <= self.high_score <= self.critical_score <= 1:
            raise ValueError(
                "tier scores must rise from medium to critical and lie between 0 and 1"
            )
        if not (0 <= self.alert_score <= 1 and 0 <= self.alert_score_if_large <= 1):
            raise ValueError("alert scores must lie between 0 and 1")
        if (
            min(
                self.large_amount,
                self.international_amount,
                self.implausible_amount,
                self.alert_amount,
            )
            <= 0
        ):
            raise ValueError("amount limits must be positive")


THRESHOLDS = Thresholds()

# Maximum delay between a change event's source timestamp and its arrival before it counts as late.
ALLOWED_LATENESS = timedelta(minutes=10)


@dataclass(frozen=True)
class Timeline:
    """UTC timestamps that the built-in queries use as reporting dates and input cutoffs."""

    history_start: datetime = datetime(2025, 3, 1)
    alert_cursor: datetime = datetime(2025, 3, 3)
    earlier_load: datetime = datetime(2025, 3, 8)
    compaction_horizon: datetime = datetime(2025, 3, 10)
    training_end: datetime = datetime(2025, 3, 10)
    last_summary_refresh: datetime = datetime(2025, 3, 12, 18)
    backlog_start: datetime = datetime(2025, 3, 12, 22)
    extracted_at: datetime = datetime(2025, 3, 13)
    forecast_day: datetime = datetime(2025, 3, 13)
    schema_change: datetime = datetime(2025, 3, 14)
    catch_up_pause: datetime = datetime(2025, 3, 14)
    as_of: datetime = datetime(2025, 3, 14, 18)


TIMELINE = Timeline()

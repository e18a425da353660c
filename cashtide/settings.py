"""The parameters of a forecast run."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from datetime import date

from cashtide.functions.business_days import BusinessCalendar
from cashtide.functions.dates import month_start
from cashtide.functions.expressions import literal


@dataclass(frozen=True)
class Settings:
    """Configuration that, together with the input tables, fully determines a forecast.

    Attributes:
        cutoff: The export date of the accounting data. Week 1 starts the day after.
        history_start: Payments collected before this date are excluded from delay statistics.
        calendar: The business days on which payments can arrive.
        max_age_days: Open invoices older than this are excluded from the forecast.
        gap_days: Consecutive candidate payment delays are more than this many days apart.
        lead_days: Days subtracted from a delay to offset the forward shift from weekday alignment.
        due_date_tries: The number of fallback dates to try from the due date when history gives no prediction.
        due_date_step_days: The interval between those fallback dates.
        trailing_days: The lookback window for a customer's billing pattern, ending at its latest invoice.
        default_dso: The payment delay for a planned customer with no history.
        default_invoice_day: The day of the month on which a planned customer with no history is invoiced.
        placeholder_tokens: Substrings that mark a customer id as a placeholder.
        plan_start: Any date in the month represented by the plan column ``fcst_0``.
        plan_months: The number of consecutive month columns ``fcst_0``, ``fcst_1``, ...
        cutoff_column: A date column holding a per-row cutoff in the ledger and plan, so that multiple runs
            are computed in one pass. ``cutoff`` must be on or before every value in this column.
        timeline_days: The cutoffs of multiple runs that share one plan and a ledger timeline, in which each
            row has a validity period. Set by :meth:`on_timeline`.
    """

    cutoff: date = date(2024, 7, 28)
    history_start: date = date(2024, 1, 1)
    calendar: BusinessCalendar = field(default_factory=BusinessCalendar)
    max_age_days: int = 120
    gap_days: int = 14
    lead_days: int = 4
    due_date_tries: int = 0
    due_date_step_days: int = 14
    trailing_days: int = 90
    default_dso: float = 30.0
    default_invoice_day: float = 30.0
    placeholder_tokens: tuple[str, ...] = ("TBD",)
    plan_start: date = date(2024, 7, 1)
    plan_months: int = 4
    cutoff_column: str | None = None
    timeline_days: tuple[date, ...] = ()

    def __post_init__(self) -> None:
        for name in ("due_date_step_days", "default_invoice_day", "plan_months"):
            if getattr(self, name) < 1:
                raise ValueError(
                    f"{name} must be at least 1, not {getattr(self, name)}"
                )

    def on_timeline(self, cutoffs: Sequence[date]) -> Settings:
        """Return a copy configured for one run per cutoff. The ``cutoff`` result column identifies each run."""
        return replace(
            self,
            cutoff=min(cutoffs),
            cutoff_column="cutoff",
            timeline_days=tuple(sorted(set(cutoffs))),
        )

    @property
    def cutoff_sql(self) -> str:
        """The cutoff as a SQL expression."""
        return self.cutoff_column or literal(self.cutoff)

    @property
    def scope(self) -> tuple[str, ...]:
        """The additional key columns that distinguish runs computed in the same pass."""
        return (self.cutoff_column,) if self.cutoff_column else ()

    @property
    def plan_columns(self) -> dict[str, date]:
        """A mapping from each monthly plan column to the first day of its month."""
        return {
            f"fcst_{n}": month_start(self.plan_start, n)
            for n in range(self.plan_months)
        }


DEFAULT_SETTINGS = Settings()

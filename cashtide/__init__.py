"""Forecast weekly cash flow from an invoice ledger and a revenue plan using Spark."""

from cashtide.functions.business_days import BusinessCalendar
from cashtide.session import build_session
from cashtide.settings import Settings

__all__ = ["BusinessCalendar", "Settings", "build_session"]

"""Column expressions shared by the operators (built-in Spark functions only)."""

from holdwise.functions.columns import (
    asset_key,
    date_key,
    ledger_date,
    quote_day,
    strip_ws,
)

__all__ = ["asset_key", "date_key", "ledger_date", "quote_day", "strip_ws"]

"""Run parameters shared by every job."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

# The calendar never starts before this day, whatever the inputs hold.
DEFAULT_FLOOR = dt.date(2000, 1, 1)
# Rates are quoted as units of foreign currency per one unit of this currency.
DEFAULT_BASE = "EUR"
# Net quantities closer to zero than this are float residue of a closed position.
RESIDUE = 1e-9


def as_date(value: dt.date | str | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


@dataclass(frozen=True)
class Params:
    """Valuation parameters.

    as_of: last calendar day (inclusive). ``None`` means "the UTC day before
    the latest ledger load", which is what a nightly run sees as yesterday.
    floor: first possible calendar day.
    base: base currency; its rate is not fetched, so it has none unless
    ``base_parity`` supplies 1.0.
    """

    as_of: dt.date | None = None
    floor: dt.date = DEFAULT_FLOOR
    base: str = DEFAULT_BASE
    base_parity: bool = False

    def __post_init__(self):
        object.__setattr__(self, "as_of", as_date(self.as_of))
        object.__setattr__(self, "floor", as_date(self.floor))

    def with_(self, **changes) -> "Params":
        return replace(self, **changes)

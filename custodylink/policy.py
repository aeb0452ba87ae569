"""Processing parameters, in one frozen object.

The clock is never read: every job that depends on "now" takes ``as_of``.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import timedelta

# Event types carried in the envelope's routing attribute (compared exactly).
STATUS = "IMPRISONMENT_STATUS-CHANGED"
MOVEMENT = "EXTERNAL_MOVEMENT_RECORD-INSERTED"
BOOKING = "BOOKING_NUMBER-CHANGED"

# Ledger states.
VALIDATED = "VALIDATED"
NO_MATCH = "NO_MATCH"
NO_MATCH_WITH_SENTENCE_DATE = "NO_MATCH_WITH_SENTENCE_DATE"
TOO_MANY_MATCHES = "TOO_MANY_MATCHES"
BOOKING_NUMBER_NOT_ASSIGNED = "BOOKING_NUMBER_NOT_ASSIGNED"
LOCATION_NOT_UPDATED = "LOCATION_NOT_UPDATED"
NOT_VALID = "NOT_VALID"
ERROR = "ERROR"
COMPLETED = "COMPLETED"
NO_LONGER_VALID = "NO_LONGER_VALID"

# Match labels, best tier first. The first three mean the offender number is
# already on the case, so the match is trusted without a date check.
ALL_SUPPLIED = "ALL_SUPPLIED"
ALL_SUPPLIED_ALIAS = "ALL_SUPPLIED_ALIAS"
NUMBER_KEY = "NUMBER_KEY"
EXTERNAL_KEY = "EXTERNAL_KEY"
NOTHING = "NOTHING"

# Failure categories of the match summary: (column stem, report key, state).
FAILURE_CATEGORIES = (
    ("no_match", "no-match", NO_MATCH),
    ("no_match_sentence", "no-match-sentence", NO_MATCH_WITH_SENTENCE_DATE),
    ("too_many_matches", "too-many-matches", TOO_MANY_MATCHES),
    ("book_number_set_fail", "book-number-set-fail", BOOKING_NUMBER_NOT_ASSIGNED),
    ("location_set_fail", "location-set-fail", LOCATION_NOT_UPDATED),
    ("error_fail", "error-fail", ERROR),
)

# Outbound domain event types.
IDENTIFIER_ADDED = "probation-case.prison-identifier.added"
IDENTIFIER_UPDATED = "probation-case.prison-identifier.updated"


@dataclass(frozen=True)
class Policy:
    """Parameters of admission, hold-back, matching, retries and reports.

    ``allowed`` empty means every prison is of interest. ``priorities`` orders
    a booking's released events; unknown types get ``other_priority``.
    Retry tiers are inclusive ``retry_count`` ranges; ``None`` is open-ended.
    """

    allowed: tuple[str, ...] = ()
    hold_back: timedelta = timedelta(minutes=15)
    priorities: tuple[tuple[str, int], ...] = ((STATUS, 0), (MOVEMENT, 1), (BOOKING, 2))
    other_priority: int = 99
    tolerance_days: int = 7
    trusted: tuple[str, ...] = (ALL_SUPPLIED, ALL_SUPPLIED_ALIAS, NUMBER_KEY)
    retry_tiers: tuple[tuple[str, int, int | None], ...] = (
        ("short", 1, 4),
        ("medium", 5, 10),
        ("long", 11, None),
    )
    retention_days: int = 30
    sla_days: int = 7
    last_retry_window: timedelta = field(default=timedelta(hours=24))

    def tier(self, name: str) -> tuple[int, int | None]:
        for tier_name, low, high in self.retry_tiers:
            if tier_name == name:
                return low, high
        raise ValueError(f"unknown retry tier {name!r}")

"""custodylink: keep prison and probation records in step, as Spark jobs.

Change events from the prison system arrive as queue envelopes. The library
admits them against prison reference tables, holds them back and coalesces
them per booking, links bookings to probation cases by identity confirmed by a
sentence date, propagates new and merged offender numbers, keeps a ledger of
every event with tiered retries and expiry, and reports on backlog, match
quality and service levels.

Every operator is a function from DataFrames to DataFrames; reading and writing
happen at the edges (``custodylink.sources`` and the ``write_*`` functions).
"""

from custodylink.policy import Policy

__all__ = ["Policy"]

"""Default dates for the queries that read from a data directory.

Reports use a fixed as-of date so that they are reproducible. Every function that uses one of these
dates also accepts it as an argument.
"""

from datetime import date, datetime

AS_OF = datetime(2021, 6, 30, 12, 0)
AS_OF_DAY = AS_OF.date()

# Incremental queries process records received at or after one of these timestamps.
YEAR_START = datetime(2021, 1, 1)
QUARTER_START = datetime(2021, 4, 1)
MONTH_START = datetime(2021, 6, 1)

# Clients whose last activity was before this date are erased.
RETENTION_CUTOFF = date(2018, 7, 1)

ACCOUNTING_START = date(2015, 1, 1)
LAST_FULL_YEAR = 2020

CALENDAR_START = date(2000, 1, 1)
CALENDAR_END = date(2030, 12, 31)

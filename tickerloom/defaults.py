"""Default load quotas and default dates for the predefined queries."""

import datetime as dt

# Maximum records loaded per symbol from each feed. DIVIDEND_QUOTA applies to dividend-only loads.
DEFAULT_QUOTA = 6
DIVIDEND_QUOTA = 10

# Queries never read the system clock, so results are reproducible. These defaults assume data collected through
# June 2025: AS_OF is the last price date to load, and REPORT_TIME is the timestamp on the next morning's report.
AS_OF = dt.date(2025, 6, 30)
REPORT_TIME = dt.datetime(2025, 7, 1, 6, 0, 0)

# Train/test cutoffs: backtest predictions start on these dates, and models train only on data available before them.
VOLATILITY_CUTOFF = dt.date(2025, 1, 1)
DIRECTION_CUTOFF = dt.date(2025, 4, 21)

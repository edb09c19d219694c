"""UTC dates that the predefined queries pass to the operators. Nothing else uses them."""

from datetime import datetime

# Date range covered by the reports (end exclusive).
REPORT_PERIOD = (datetime(2026, 2, 27), datetime(2026, 3, 10))

# Tables are compared as they were before and after this load time.
RELOAD_TIME = datetime(2026, 3, 7, 12, 30)

# Incremental jobs replay runs at these times, followed by a final run over all data.
RUN_TIMES = (datetime(2026, 3, 4, 12, 30), RELOAD_TIME)

# Date range to backfill (end exclusive).
OUTAGE = (datetime(2026, 3, 3), datetime(2026, 3, 5))

# The forecast is trained on candles before this cutoff.
TRAINING_END = datetime(2026, 3, 7)

# Reference time for freshness checks.
CHECK_TIME = datetime(2026, 3, 9)

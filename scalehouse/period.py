"""Default reporting period for the predefined queries.

Run times are passed as arguments instead of being read from the system clock, so every run is reproducible.
"""

from datetime import date, datetime, timezone

from scalehouse.domain import SITES

RUN_TIME = datetime(2024, 1, 31, 0, 15, tzinfo=timezone.utc)
REPORT_DAY = date(2024, 1, 30)
REPORT_SITES = tuple(SITES)

# Incremental run times before RUN_TIME. Each run only sees data loaded before its run time.
EARLIER_RUNS = (
    datetime(2024, 1, 11, tzinfo=timezone.utc),
    datetime(2024, 1, 21, tzinfo=timezone.utc),
)

# Timestamp at which a replayed stream is stopped and resumed.
MID_PERIOD = datetime(2024, 1, 16, tzinfo=timezone.utc)

# Time bounds for model training data.
FAULT_MODEL_CUTOFF = datetime(2024, 1, 21, tzinfo=timezone.utc)
FORECAST_TRAINING_START = datetime(2024, 1, 1, tzinfo=timezone.utc)
FORECAST_CUTOFF = datetime(2024, 1, 24, tzinfo=timezone.utc)

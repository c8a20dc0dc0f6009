"""Default dates and ids for the built-in queries.

The values are fixed so that query results are reproducible. The underlying jobs do not use these defaults.
"""

from datetime import date, datetime

LOAD_TIME = datetime(2025, 3, 9)
RETAIN_FROM = datetime(2025, 2, 1)
ABANDONED_BEFORE = datetime(2025, 2, 22)
TRAIN_BEFORE = datetime(2025, 2, 15)
LAST_KNOWN_DAY = date(2025, 2, 20)
RUN_ID = "pr-cbb0bf3584112be1"

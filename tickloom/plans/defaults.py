"""Default dates and settings for the named queries."""

from datetime import UTC, date, datetime

RUN_DATE = date(2024, 2, 28)

# The timestamp at which the consumer starts tailing the topic.
FOLLOW_FROM = datetime(2024, 2, 29, tzinfo=UTC)

# Models train on data before these cutoff dates, and score the rest.
FILING_CUT_OFF = date(2021, 1, 1)
BAR_CUT_OFF = date(2024, 2, 27)

# The streaming queries process a backlog in large batches.
BACKLOG_BATCH_BYTES = 256 * 1024**3

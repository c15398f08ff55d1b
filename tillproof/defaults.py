"""Default reporting dates, used when the caller does not specify any."""

from datetime import date, datetime

BUSINESS_DAY = date(2023, 12, 28)

# Publication time of the business day's report. Rows received at or after this time are late.
PUBLISHED_AT = datetime(2023, 12, 29, 12)

PERIOD_START = date(2023, 12, 11)
PERIOD_END = date(2024, 1, 7)

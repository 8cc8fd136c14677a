"""Default parameter values shared by several jobs."""

from datetime import date

KEYWORD = "developer"
AS_OF = date(2024, 2, 15)

# Collection began a month ahead of the reporting quarter, so its first report has a full month.
COLLECTION_START = date(2023, 12, 1)
QUARTER_START = date(2024, 1, 1)
QUARTER_END = date(2024, 3, 31)

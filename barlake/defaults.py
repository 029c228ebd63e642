"""Default dates and ticker lists for the built-in queries. Override them through each query's arguments."""

from datetime import date, datetime

# Reference date for report lookback periods.
AS_OF = date(2025, 7, 31)

# Nightly run timestamps for the historical load and the refresh from raw responses.
HISTORY_RUN = datetime(2025, 7, 31, 22)
REFRESH_RUN = datetime(2025, 8, 20, 22)

# Exclusive cutoff for recent returns, 180 days before AS_OF.
RECENT_AFTER = date(2025, 2, 1)

# Train/test split: forecasts are trained on bars before this date and tested on the rest.
TEST_FROM = date(2025, 1, 1)

MARKET_FUND = "MKTALL"

DASHBOARD_TICKERS = (
    "ZORVAQ",
    "QUELMY",
    "VYXANO",
    "KRUNEQ",
    "ZELPHU",
    "OQARON",
    "BRYVOQ",
    "XANTUV",
    "WULMOQ",
)
WIDE_FILE_TICKERS = (
    "AVORIX",
    "BELQON",
    "CYNTHU",
    "DORVEX",
    "ELUNIQ",
    "FYRANO",
    "GOLVEQ",
    "HEXUMI",
    "IXOLAN",
)

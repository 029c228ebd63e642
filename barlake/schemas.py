"""Schemas for the input tables and warehouse layers. Timestamps are timezone-naive."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TIME = TimestampNTZType()
TEXT = StringType()
DOUBLE = DoubleType()
LONG = LongType()

BAR_KEY = ("ticker", "date")
PRICE_COLUMNS = ("open", "high", "low", "close")
OHLCV_COLUMNS = (*PRICE_COLUMNS, "volume")
COMPANY_ATTRIBUTES = ("company_name", "sector", "industry", "currency")

# Sort key that orders the fetched versions of a bar from oldest to newest.
FETCH_ORDER = ("fetched_at", "fetch_id")


def struct_of(base: StructType | None = None, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base` followed by `columns`."""
    return StructType(
        [
            *(base or ()),
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


BAR_SCHEMA = struct_of(
    date=TIME,
    ticker=TEXT,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    volume=LONG,
)
FETCHED_BAR_SCHEMA = struct_of(BAR_SCHEMA, fetch_id=LONG, fetched_at=TIME)
SILVER_SCHEMA = struct_of(BAR_SCHEMA, load_date=TIME, status=TEXT)

# Report table schemas. `load` is the silver version committed by the load.
INVALID_ROW_SCHEMA = struct_of(
    date=TIME, ticker=TEXT, status=TEXT, load_date=TIME, load=LONG
)
SKIPPED_TICKER_SCHEMA = struct_of(
    fetch_id=LONG, ticker=TEXT, missing_metrics=TEXT, run_day=TIME
)

COMPANY_SCHEMA = struct_of(
    ticker=TEXT, company_name=TEXT, sector=TEXT, industry=TEXT, currency=TEXT
)
COMPANY_UPDATE_SCHEMA = struct_of(COMPANY_SCHEMA, update_id=LONG)
WATCHLIST_MEMBER_SCHEMA = struct_of(watchlist_id=LONG, ticker=TEXT)

TICK_SCHEMA = struct_of(
    tick_id=LONG, ticker=TEXT, traded_at=TIME, price=DOUBLE, shares=LONG
)

RESPONSE_SCHEMA = struct_of(
    fetch_id=LONG,
    fetched_at=TIME,
    requested=ArrayType(TEXT),
    header=ArrayType(TEXT),
    frame=ArrayType(struct_of(date=TIME, cells=ArrayType(DOUBLE))),
)

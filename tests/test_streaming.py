"""Tests for streaming jobs across multiple micro-batches, including crash recovery."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from barlake.defaults import AS_OF
from barlake.definitions import load_sql_statement
from barlake.functions.dates import timestamp
from barlake.schemas import BAR_SCHEMA, FETCHED_BAR_SCHEMA, TICK_SCHEMA
from barlake.sources.dataset import TABLE_SCHEMAS, Dataset
from barlake.streaming import bars, ingest, queries, spikes, ticks
from barlake.streaming.live_table import STATE_STORE_CONF
from tests import odd_rows
from tests.builders import (
    make_bar,
    company,
    day,
    fetched,
    frame,
    make_tick,
    values,
    write_parquet,
)
from tests.comparing import assert_same_rows, run_sql

# Job name -> (source table, factory that builds the job from the stream, the static tables and its directory).
JOBS = {
    "landing_to_silver": (
        "landing_prices",
        lambda stream_df, dataset, job_dir: ingest.silver(stream_df, job_dir),
    ),
    "quality_counts": (
        "landing_prices",
        lambda stream_df, dataset, job_dir: ingest.quality_counts(stream_df, job_dir),
    ),
    "dimension_upsert": (
        "ticker_updates",
        lambda stream_df, dataset, job_dir: ingest.dimension(
            stream_df, dataset.companies(), job_dir
        ),
    ),
    "latest_drawdown": (
        "bronze_prices",
        lambda stream_df, dataset, job_dir: bars.latest_drawdown(stream_df, job_dir),
    ),
    "sector_monthly_volume": (
        "bronze_prices",
        lambda stream_df, dataset, job_dir: bars.sector_monthly_volume(
            stream_df, dataset.companies(), job_dir
        ),
    ),
    "volume_spikes": (
        "bronze_prices",
        lambda stream_df, dataset, job_dir: spikes.volume_spikes(stream_df, job_dir),
    ),
    "ticks_to_daily_bars": (
        "intraday_ticks",
        lambda stream_df, dataset, job_dir: ticks.daily_bars(stream_df, job_dir, AS_OF),
    ),
    "five_minute_bars": (
        "intraday_ticks",
        lambda stream_df, dataset, job_dir: ticks.intraday_bars(stream_df, job_dir),
    ),
    "price_move_alerts": (
        "intraday_ticks",
        lambda stream_df, dataset, job_dir: ticks.price_move_alerts(
            stream_df, dataset.valid_rows(), job_dir
        ),
    ),
}


def fail_after_batches(job, batches):
    """Return a copy of `job` that fails after writing `batches` micro-batches, before Spark commits the last one."""
    remaining = iter(range(batches - 1, -1, -1))

    def apply_batch(batch_df):
        job.apply(batch_df)
        if not next(remaining):
            raise ConnectionError("crashed after the write")

    return replace(job, apply=apply_batch)


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_and_replayed_batches_match_reference_sql(
    spark, odd_tables, tmp_path, name
):
    table, job_factory = JOBS[name]
    rows = odd_rows.tables()[table]
    for batch_index in range(3):
        write_parquet(
            tmp_path / "arrived" / f"{batch_index}.parquet",
            rows[batch_index::3],
            TABLE_SCHEMAS[table],
        )
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")

    def create_job():
        stream_reader = session.readStream.schema(TABLE_SCHEMAS[table]).option(
            "maxFilesPerTrigger", 1
        )
        return job_factory(
            stream_reader.parquet(str(tmp_path / "arrived")),
            Dataset(session, odd_tables),
            str(tmp_path / "job"),
        )

    with pytest.raises(StreamingQueryException, match="crashed after the write"):
        fail_after_batches(create_job(), batches=2).catch_up()

    assert_same_rows(
        create_job().catch_up(),
        run_sql(load_sql_statement("streaming", name), odd_tables),
    )
    assert all(session.conf.get(key, None) is None for key in STATE_STORE_CONF)


def test_silver_rewrites_month_partition_only_for_earlier_version(spark, tmp_path):
    def ingest_batch(fetch_id, rows):
        versions = [fetched(row, fetch_id, day(100 + fetch_id)) for row in rows]
        write_parquet(
            tmp_path / "landing_prices.parquet" / f"{fetch_id}.parquet",
            versions,
            FETCHED_BAR_SCHEMA,
        )
        return queries.landing_to_silver(spark, str(tmp_path), str(tmp_path / "job"))

    initial_files = set(
        ingest_batch(5, [make_bar("A", 1), make_bar("A", 40)]).inputFiles()
    )
    assert initial_files < set(
        ingest_batch(
            6, [make_bar("A", 1), make_bar("B", 1), make_bar("B", 40)]
        ).inputFiles()
    )

    silver_df = ingest_batch(4, [make_bar("A", 40)])
    assert values(silver_df, "ticker", "fetch_id") == [
        ("A", 4),
        ("A", 5),
        ("B", 6),
        ("B", 6),
    ]
    assert len(initial_files & set(silver_df.inputFiles())) == 1


def test_late_arriving_bars_retract_volume_spike_months_later(spark, tmp_path):
    def ingest_batch(name, rows):
        write_parquet(
            tmp_path / "bronze_prices.parquet" / f"{name}.parquet", rows, BAR_SCHEMA
        )
        return values(
            queries.volume_spikes(spark, str(tmp_path), str(tmp_path / "job")),
            "ticker",
            "avg_volume_30d",
        )

    weekly_bars = [make_bar(ticker, 7 * week) for ticker in "AB" for week in range(40)]
    assert ingest_batch("history", weekly_bars) == []
    assert ingest_batch(
        "today", [make_bar("A", 280, volume=160), make_bar("B", 280, volume=160)]
    ) == [("A", 102), ("B", 102)]
    assert ingest_batch(
        "late",
        [
            make_bar("A", 150, volume=150),
            make_bar("A", 151, volume=150),
            make_bar("A", 152, volume=150),
        ],
    ) == [("B", 102)]


def test_daily_bars_table_excludes_current_day_until_complete(spark, tmp_path):
    def ingest_ticks(trades, today):
        write_parquet(
            tmp_path / "intraday_ticks.parquet" / f"{today.day}.parquet",
            trades,
            TICK_SCHEMA,
        )
        daily_bars = values(
            queries.ticks_to_daily_bars(
                spark, str(tmp_path), str(tmp_path / "job"), today
            )
        )
        stored_dates = [
            value
            for path in (tmp_path / "job/table").rglob("*.parquet")
            for value in pq.read_table(path)["date"]
        ]
        assert all(date.as_py() < today for date in stored_dates)
        return daily_bars

    assert (
        ingest_ticks(
            [make_tick(1, "A", day(1, 10), 5.0), make_tick(3, "B", day(2))],
            today=day(1),
        )
        == []
    )
    assert ingest_ticks([make_tick(2, "A", day(1, 15), 4.0)], today=day(2)) == [
        (day(1), "A", 5, 5, 4, 4, 2)
    ]
    assert ingest_ticks([], today=day(3)) == [
        (day(1), "A", 5, 5, 4, 4, 2),
        (day(2), "B", 10, 10, 10, 10, 1),
    ]


def make_initial_and_incremental_rows(table):
    """Return an initial batch for 300 tickers and a small incremental batch for 5 of them."""
    tickers = [f"T{i}" for i in range(300)]
    if table == "ticker_updates":
        updates = [
            company(ticker, update_id=i)
            for i, ticker in enumerate(tickers + tickers[:5])
        ]
        return updates[:300], updates[300:]
    if table == "intraday_ticks":
        trades = [
            make_tick(i, ticker, day(1, 10))
            for i, ticker in enumerate(tickers + tickers[:5])
        ]
        return trades[:300], trades[300:]
    history = [
        make_bar(ticker, day_number, volume=10**day_number)
        for ticker in tickers
        for day_number in (1, 2)
    ]
    return history, [make_bar(ticker, 3, volume=1000) for ticker in tickers[:5]]


@pytest.mark.parametrize(
    "name",
    sorted(set(JOBS) - {"landing_to_silver", "quality_counts", "price_move_alerts"}),
)
def test_incremental_batch_writes_only_affected_rows_and_keeps_existing_files(
    spark, tmp_path, name
):
    table = JOBS[name][0]
    write_parquet(
        tmp_path / "dim_ticker.parquet",
        [company(f"T{n}", str(n)) for n in range(300)],
        TABLE_SCHEMAS["dim_ticker"],
    )

    def ingest_batch(batch_index, rows):
        write_parquet(
            tmp_path / f"{table}.parquet" / f"{batch_index}.parquet",
            rows,
            TABLE_SCHEMAS[table],
        )
        current_files = getattr(queries, name)(
            spark, str(tmp_path), str(tmp_path / "job")
        ).inputFiles()
        return set(current_files), sum(
            pq.read_metadata(path).num_rows
            for path in (tmp_path / "job").rglob("*.parquet")
        )

    (files_before, rows_before), (files_after, rows_after) = (
        ingest_batch(*batch)
        for batch in enumerate(make_initial_and_incremental_rows(table))
    )
    assert files_before < files_after and 0 < rows_after - rows_before <= 15


def test_volume_spikes_for_new_day_read_only_recent_partitions(spark, tmp_path):
    def ingest_batch(name, rows):
        write_parquet(
            tmp_path / "bronze_prices.parquet" / f"{name}.parquet", rows, BAR_SCHEMA
        )
        return values(
            queries.volume_spikes(spark, str(tmp_path), str(tmp_path / "job")), "ticker"
        )

    ingest_batch(
        "history",
        [make_bar("A", day_number) for day_number in range(1, 200)]
        + [make_bar("YOUNG", 199)],
    )
    # Deliberately corrupt the January to April partitions to prove that they are not read.
    for path in (tmp_path / "job" / "volumes").glob(
        "data/*/part=2025-0[1-4]-01/*.parquet"
    ):
        path.write_bytes(b"not Parquet")
    assert ingest_batch(
        "today", [make_bar("A", 200, volume=900), make_bar("YOUNG", 200, volume=900)]
    ) == ["A", "YOUNG"]


def test_price_alerts_spread_skewed_ticker_across_partitions_without_aqe(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    trades = [
        make_tick(i, "BUSY" if i % 3 else f"T{i}", day(1, 10), 20.0)
        for i in range(3000)
    ]
    ticks_df = frame(session, trades, TICK_SCHEMA).withColumn("date", timestamp(day(1)))
    prev_closes_df = ticks_df.selectExpr(
        "ticker", "date", "10D AS prev_close"
    ).distinct()

    moves_df = ticks.detect_price_moves(
        ticks_df, prev_closes_df, ticks.NO_ALERT_RATIO_BOUNDS, hot_rows=20
    )

    partition_sizes = values(
        moves_df.selectExpr("spark_partition_id() AS task").groupBy("task").count(),
        "count",
    )
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 700

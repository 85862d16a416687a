"""Streaming jobs that process workbook rows as they are entered.

Polls are entered weeks late and dates get mistyped, so these jobs set no watermark and never drop late data.
Their state holds one small entry per poll, week or distinct row.

One sheet may dominate a batch, and Spark can't split hot keys in a stateful stream. Jobs that need races and
rules therefore join each micro-batch as a static DataFrame and keep their running aggregates in the store.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    lit,
    pmod,
    when,
)

from polltide.core.scratch import materialise, resolve_output_folder
from polltide.functions.dates import utc_date, week_start
from polltide.functions.numbers import to_decimal, strict_sum, total_status
from polltide.model.inputs import build_model_input
from polltide.model.posterior import explode_options
from polltide.model.walk import compute_daily_states
from polltide.operators.options import get_harmonised_rows
from polltide.operators.polls import POLL_KEY, materialise_polls, with_poll_key
from polltide.operators.sheet import TYPED_COLUMNS, get_affected_races, parse_sheet
from polltide.settings import AS_OF
from polltide.sources.store import Store
from polltide.sources.tables import stream_table
from polltide.sources.workbook import FREE_TEXT_COLUMNS, Workbook
from polltide.streaming.copies import deduplicate_stream
from polltide.streaming.sinks import (
    AppendOnlyTable,
    build_merge_writer,
    run_streams,
    build_upsert_writer,
    union_stored_rows,
)

# A row entered more than this many days after its fieldwork ended counts as late.
LATE_AFTER_DAYS = 14

# Number of hash buckets that partition the received rows. The layout of existing data depends on this value.
SHEET_BUCKETS = 64

# Rows with the same raw values in these columns are duplicates.
DEDUP_COLUMNS = [
    "sheet",
    "poll_id",
    "house",
    "start_date",
    "end_date",
    "question",
    "matchup",
    "candidate",
    "party",
    "pct_party",
    "pct_candidate",
]


def stream_sheet_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append parsed rows to a table, quarantine rows without a poll id, and return counts per sheet and day."""
    sheet = stream_table(spark, data_dir, "poll_sheet", files_per_batch)
    root = resolve_output_folder(spark, output_dir)
    typed_table = AppendOnlyTable(
        parse_sheet(sheet).select(*TYPED_COLUMNS), root, "typed"
    )
    quarantine_table = AppendOnlyTable(
        sheet.filter("poll_id IS NULL"), root, "quarantine"
    )
    run_streams(typed_table.writer, quarantine_table.writer, interval=interval)

    entry_date = utc_date(col("entered_at"))
    quarantined_df = quarantine_table.read().select("sheet", "entered_at")
    return (
        typed_table.read()
        .unionByName(quarantined_df, allowMissingColumns=True)
        .groupBy("sheet", entry_date.alias("entry_date"))
        .agg(
            count("poll_id").alias("n_accepted"),
            expr("count_if(poll_id IS NULL)").alias("n_quarantined"),
            expr("count(poll_id) - count(coalesce(pct_party, pct_candidate))").alias(
                "n_without_share"
            ),
            count_if(datediff(entry_date, "end_date") > LATE_AFTER_DAYS).alias(
                "n_late"
            ),
        )
    )


def stream_distinct_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append distinct sheet rows to a table, dropping duplicates from repeated pastes or redelivery."""
    sheet = stream_table(spark, data_dir, "poll_sheet", files_per_batch).filter(
        "poll_id IS NOT NULL"
    )
    table = AppendOnlyTable(
        deduplicate_stream(sheet.select(*DEDUP_COLUMNS)),
        resolve_output_folder(spark, output_dir),
        "rows",
    )
    run_streams(table.writer, interval=interval)
    return table.read()


def stream_poll_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a running total of each poll question's shares, to flag totals other than 100 immediately."""
    store = Store(
        spark,
        resolve_output_folder(spark, output_dir),
        ["sheet", "poll_id", "question", "matchup"],
    )
    share = coalesce("pct_candidate", "pct_party")
    total = strict_sum(to_decimal(col("value")))
    totals = (
        parse_sheet(stream_table(spark, data_dir, "poll_sheet", files_per_batch))
        .withColumn("value", share)
        .groupBy(*store.keys)
        .agg(
            count("*").alias("n_rows"),
            count_if(col("value").isNull()).alias("n_missing"),
            total.cast("double").alias("total"),
            total_status(total).alias("status"),
            F.max("entered_at").alias("last_entered"),
        )
    )
    run_streams(build_upsert_writer(totals, store, "totals"), interval=interval)
    return store.read("totals")


def stream_contender_coverage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Emit each poll, with its completion time, once its rows cover all of its race's contenders."""
    store = Store(spark, resolve_output_folder(spark, output_dir), POLL_KEY)
    workbook = _read_streaming_workbook(spark, data_dir, files_per_batch)

    def get_first_seen(df: DataFrame) -> DataFrame:
        """Return the earliest entry time per poll and contender. All other options share ``contender_no`` 0."""
        return df.groupBy(*POLL_KEY, "n_required", "contender_no").agg(
            F.min("entered_at").alias("entered_at")
        )

    def merge_batch(batch_df: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
        updates = materialise(
            get_first_seen(
                with_poll_key(get_harmonised_rows(workbook.with_sheet(batch_df)))
            )
        )
        first_seen_df = get_first_seen(union_stored_rows(updates, store, "named"))
        seen_at = when(col("contender_no") > 0, col("entered_at"))
        polls = first_seen_df.groupBy(*POLL_KEY, "n_required").agg(
            count(seen_at).alias("n_named"),
            coalesce(F.max(seen_at), F.min("entered_at")).alias("complete_at"),
        )
        complete_polls = polls.filter("n_named = n_required").select(
            *POLL_KEY, "complete_at"
        )
        return updates, {"named": first_seen_df, "complete_polls": complete_polls}

    run_streams(
        build_merge_writer(workbook.sheet, store, "complete_polls", merge_batch),
        interval=interval,
    )
    return store.read("complete_polls")


def stream_weekly_shares(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each contender's average share per fieldwork week, updating past weeks as late polls arrive."""
    store = Store(
        spark,
        resolve_output_folder(spark, output_dir),
        ["race_id", "week_start", "option"],
    )
    workbook = _read_streaming_workbook(spark, data_dir, files_per_batch)

    def merge_aggregates(df: DataFrame) -> DataFrame:
        return df.groupBy(*store.keys).agg(
            F.sum("n_rows").alias("n_rows"),
            to_decimal(F.sum("total")).alias("total"),
            F.min("min_pct").alias("min_pct"),
            F.max("max_pct").alias("max_pct"),
        )

    def merge_batch(batch_df: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
        pct = col("pct")
        shares = (
            get_harmonised_rows(workbook.with_sheet(batch_df))
            .filter(
                "contender_no > 0 AND end_date IS NOT NULL AND pct BETWEEN 0 AND 100"
            )
            .withColumns(
                {"week_start": week_start(col("end_date")), "option": col("renamed")}
            )
            .withColumns(
                {
                    "n_rows": lit(1),
                    "total": to_decimal(pct),
                    "min_pct": pct,
                    "max_pct": pct,
                }
            )
        )
        updates = materialise(merge_aggregates(shares))
        mean = col("total").cast("double") / col("n_rows")
        return updates, {
            "weeks": merge_aggregates(
                union_stored_rows(updates, store, "weeks")
            ).withColumn("mean_pct", mean)
        }

    run_streams(
        build_merge_writer(workbook.sheet, store, "weeks", merge_batch),
        interval=interval,
    )
    return store.read("weeks").select(
        *store.keys, "n_rows", "mean_pct", "min_pct", "max_pct"
    )


def stream_estimate_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each race's current estimate, recomputing the races affected by each micro-batch.

    A late row can complete or disqualify an old poll, so one stream appends all rows to a table, and a second
    streams from that table and re-estimates the affected races from their full history. The table is partitioned
    into hash buckets by sheet, so each batch reads only the buckets containing its sheets.
    """
    root = resolve_output_folder(spark, output_dir)
    workbook = _read_streaming_workbook(spark, data_dir, files_per_batch)
    raw_table = AppendOnlyTable(
        workbook.sheet.withColumn("bucket", _sheet_bucket()),
        root,
        "received",
        ["bucket"],
    )
    store = Store(spark, f"{root}/as_of={as_of}", ["race_id"])

    def refresh_estimates(
        batch_df: DataFrame,
    ) -> tuple[DataFrame, dict[str, DataFrame]]:
        races = materialise(get_affected_races(workbook.with_sheet(batch_df)))
        buckets = [
            bucket for (bucket,) in races.select(_sheet_bucket()).distinct().collect()
        ]
        affected_workbook = workbook.with_sheet(
            raw_table.read().filter(col("bucket").isin(buckets))
        ).extract(races)
        estimate = explode_options(
            compute_daily_states(
                build_model_input(materialise_polls(affected_workbook), as_of),
                last_day_only=True,
            )
        )
        return races, {
            "estimate": estimate.select("race_id", "option", "n_polls", "mean", "sd")
        }

    run_streams(raw_table.writer)
    refresh_writer = build_merge_writer(
        raw_table.stream(), store, "estimate", refresh_estimates
    )
    run_streams(
        refresh_writer, *([raw_table.writer] if interval else []), interval=interval
    )
    return store.read("estimate")


def _read_streaming_workbook(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> Workbook:
    sheet = stream_table(spark, data_dir, "poll_sheet", files_per_batch)
    return Workbook.read(spark, data_dir).with_sheet(sheet.drop(*FREE_TEXT_COLUMNS))


def _sheet_bucket() -> Column:
    return pmod(F.hash("sheet"), lit(SHEET_BUCKETS))

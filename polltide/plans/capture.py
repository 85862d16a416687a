"""Jobs for the capture database, where each poll is a form that can have multiple result entries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from polltide.core.joins import keep_latest, filter_by_keys
from polltide.core.scratch import materialise, resolve_output_folder
from polltide.operators import capture
from polltide.plans.loading import read_capture
from polltide.sources.store import Store, Table, publish
from polltide.sources.tables import read_tables

# Entries created before this timestamp make up the initial load of the results table.
FIRST_LOAD_END = datetime(2024, 5, 1, tzinfo=UTC)


def relational_base(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    jdbc_url: str | None = None
) -> DataFrame:
    """Publish the model's base table: each form's latest result, joined with its form, design and colours."""
    base = capture.assemble_base(read_capture(spark, data_dir, jdbc_url))
    return publish(spark, output_dir, base=Table(base, ["race_id"])).read("base")


def relational_join_audit(
    spark: SparkSession, data_dir: str, *, jdbc_url: str | None = None
) -> DataFrame:
    """List the records that the base table's joins would silently drop, leave with nulls or duplicate."""
    return capture.join_issues(read_capture(spark, data_dir, jdbc_url))


def entry_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-party changes in each revision of a form's result."""
    return capture.revisions(
        *read_tables(spark, data_dir, "result_entries", "result_votes")
    )


def form_results_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    since: datetime = FIRST_LOAD_END
) -> DataFrame:
    """Upsert entries created at or after ``since`` into the stored table of each form's current result.

    An empty store first gets an initial load of the earlier entries.
    """
    entries, votes = read_tables(spark, data_dir, "result_entries", "result_votes")
    store = Store(spark, resolve_output_folder(spark, output_dir), ["form_id"])
    is_new = col("created_at") >= lit(since)
    if not store.tables():
        merge_results(store, capture.entry_results(entries.filter(~is_new), votes))
    merge_results(store, capture.entry_results(entries.filter(is_new), votes))
    return store.read("results").filter("party IS NOT NULL")


def merge_results(store: Store, batch: DataFrame) -> None:
    """Upsert ``batch``, keeping the latest entries for each of its forms across incoming and stored rows.

    Rows with a null party are stored too, because an entry with no parties still supersedes older ones.
    """
    results = materialise(batch)
    form_ids = results.select("form_id").distinct()
    if store.tables():
        stored = filter_by_keys(store.read("results"), form_ids)
        batch_entry_ids = results.select("entry_id").distinct()
        results = results.unionByName(
            stored.join(batch_entry_ids, "entry_id", "left_anti")
        )
    store.replace(
        form_ids,
        {
            "results": Table(
                keep_latest(results, ["form_id"], col("entry_at")), ["form_id"]
            )
        },
    )

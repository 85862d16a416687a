"""Helpers for word spans within documents. Indices are zero-based, with ``start`` inclusive and ``end`` exclusive."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

SPANS_TYPE = "array<struct<start: int, end: int>>"


def merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent (doc_id, start, end) rows into a sorted ``spans`` array per document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_span = col("reached").isNull() | (col("start") > col("reached"))
    # A merged span ends at the maximum end seen before the next merged span starts.
    grouped_df = (
        spans_df.withColumn("reached", previous_max_end)
        .groupBy("doc_id")
        .agg(
            sort_array(
                collect_list(when(starts_new_span, struct("start", "reached")))
            ).alias("openings"),
            F.max("end").alias("last_end"),
        )
    )

    def build_span(boundary: Column, index: Column) -> Column:
        end = coalesce(get("openings", index + 1).reached, "last_end")
        return struct(boundary.start.alias("start"), end.alias("end"))

    return grouped_df.select("doc_id", transform("openings", build_span).alias("spans"))


def spans_or_empty(column_name: str) -> Column:
    """Replace null spans with an empty array, for documents left unmatched by an outer join."""
    return coalesce(column_name, array().cast(SPANS_TYPE))


def count_covered_words(spans: Column) -> Column:
    """Count the words covered by an array of merged spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda total, span: total + span.end - span.start
    )

"""Column expressions for parsing and formatting RFC 4180 CSV records.

Spark's CSV source needs one schema for all files and tolerates stray quotes. Exported sheets each have
their own header and their malformed lines must be quarantined, so their records are handled as text.
All quantifiers are possessive: a cell of any length is matched in one pass, without recursion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

_QUOTED = '(?:"[^"]*+")++'
_CELL = f'(?:{_QUOTED}|[^",]*+)'


def split_cells(record: Column) -> Column:
    """Split a record into cells, preserving their quotes. Return null if the quoting is malformed."""
    cells = regexp_extract_all(concat(record, lit(",")), lit(f"({_CELL}),"), 1)
    is_well_formed = record.rlike(rf"\A{_CELL}(?:,{_CELL})*+\z")
    return when(~record.contains('"'), split(record, ",")).when(is_well_formed, cells)


def unquote(cell: Column) -> Column:
    """Strip the enclosing quotes from a :func:`split_cells` cell and unescape doubled quotes."""
    unescaped = replace(substr(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(cell.startswith('"'), unescaped).otherwise(cell)


def join_cells(cells: Column) -> Column:
    """Join a string array into a CSV record. Values are quoted to preserve blanks; nulls become empty cells."""

    def quote_cell(cell: Column) -> Column:
        quote = lit('"')
        return coalesce(concat(quote, replace(cell, quote, lit('""')), quote), lit(""))

    return array_join(transform(cells, quote_cell), ",")


def split_records(content: Column) -> Column:
    """Split well-formed CSV text with LF-terminated lines into records, preserving newlines inside quotes."""
    return regexp_extract_all(content, lit(f'((?:{_QUOTED}|[^"\n]++)*+)\n'), 1)

"""Parse exported sheet files, each with its own manually entered header, into raw sheet rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    map_from_arrays,
    nullif,
    posexplode,
    regexp_extract,
    sha2,
    size,
    split,
    transform,
    try_element_at,
    when,
)

from polltide.core.binding import pushdown_barrier
from polltide.core.joins import join_lookup
from polltide.core.partitioning import repartition_by_keys
from polltide.functions.csv_text import split_cells, unquote
from polltide.functions.text import snake_case, make_names_unique

# Maps each normalised header to its sheet column.
HEADER_TO_COLUMN = {
    "id": "poll_id",
    "casa_encuestadora": "house",
    "numero_de_entrevistas": "n_resp",
    "error_muestral": "margin_error",
    "levantamiento": "survey_mode",
    "tipo_de_levantamiento": "survey_mode",
    "fecha_de_publicacion": "pub_date",
    "inicio": "start_date",
    "final": "end_date",
    "tipo_de_pregunta": "question",
    "careo": "matchup",
    "candidato_publicado": "candidate_published",
    "candidato_modelo": "candidate",
    "partido_o_alianza": "party",
    "intencion_de_voto_por_partido_bruta": "pct_party",
    "intencion_de_voto_por_candidato_bruta": "pct_candidate",
}
EXPECTED_COLUMNS = list(dict.fromkeys(HEADER_TO_COLUMN.values()))
_DATE_COLUMNS = ("pub_date", "start_date", "end_date")

# Only a sheet's leading columns hold data; analysts use the rest for notes. The national sheet has fewer.
N_DATA_COLUMNS = 27
NATIONAL_SHEET = "Nacional"
NATIONAL_DATA_COLUMNS = 17

# Each file arrives as a single value. Repartition its lines in blocks so that large files are parsed in parallel.
_LINES_PER_BLOCK = 1000


def clean_headers(uploads: DataFrame) -> DataFrame:
    """Return each upload's header cells with their raw text and a unique snake-case name."""
    headers = _with_header(uploads).withColumn("names", transform("header", snake_case))
    headers = headers.withColumn("names", make_names_unique(col("names")))
    return headers.select(
        "upload_id", posexplode(arrays_zip("header", "names"))
    ).selectExpr(
        "upload_id",
        "pos + 1 AS position",
        "col.header AS raw_header",
        "col.names AS clean_name",
    )


def parse_lines(uploads: DataFrame) -> DataFrame:
    """Parse non-empty data lines into sheet columns, with the raw text and a ``reason`` for rejected lines."""
    # Each column uses its first matching header, so duplicate headers need no suffix here.
    positions = transform(
        lit(EXPECTED_COLUMNS), lambda name: array_position("columns", name).cast("int")
    )
    lines = (
        _with_layout(uploads)
        .withColumn("places", positions)
        .select(
            "*",
            posexplode(when(col("n_columns") > 0, split("body", r"\r?\n"))).alias(
                "index", "line"
            ),
        )
        .filter("index > 0 AND line != ''")
        .transform(
            repartition_by_keys, "upload_id", expr(f"index div {_LINES_PER_BLOCK}")
        )
        .withColumn("cells", pushdown_barrier(split_cells(col("line"))))
    )
    reason = when(col("cells").isNull(), "quoting").when(
        size("cells") != col("n_columns"), "cell_count"
    )
    return lines.select(
        "upload_id",
        (col("index") + 1).alias("line_no"),
        "sheet",
        *(_cell(name).alias(name) for name in EXPECTED_COLUMNS),
        "uploaded_at",
        when(reason.isNotNull(), col("line")).alias("line"),
        reason.alias("reason"),
    )


def get_accepted_rows(lines: DataFrame) -> DataFrame:
    """Return well-formed lines with a poll id as sheet rows, using the upload time as ``entered_at``."""
    rows = (
        lines.filter(_is_accepted())
        .drop("line", "reason")
        .withColumnRenamed("uploaded_at", "entered_at")
    )
    return rows.withColumns(
        dict.fromkeys(["source_url", "notes"], lit(None).cast("string"))
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return malformed lines with their raw text and rejection reason."""
    return lines.filter("reason IS NOT NULL").select(
        "upload_id", "line_no", "sheet", "reason", "line"
    )


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Return each upload's validation status, missing columns, line counts and duplicate flag."""
    counts = (
        parse_lines(uploads)
        .groupBy("upload_id")
        .agg(
            count("*").alias("n_lines"),
            count("reason").alias("n_rejected"),
            count_if(_is_accepted()).alias("n_accepted"),
        )
    )
    missing = array_except(lit(sorted(EXPECTED_COLUMNS)), "columns")
    headers = _with_layout(uploads).select(
        "upload_id", "n_columns", array_join(missing, ",").alias("missing")
    )
    status = (
        when(col("n_columns") == 0, "no_header")
        .when(col("missing") != "", "missing_columns")
        .when(col("n_rejected") > 0, "bad_lines")
        .otherwise("ok")
    )
    count_cols = ["n_lines", "n_rejected", "n_accepted"]
    return (
        headers.join(_flag_duplicate_uploads(uploads), "upload_id")
        .join(counts, "upload_id", "left")
        .fillna(0, count_cols)
        .select(
            "upload_id",
            status.alias("status"),
            "n_columns",
            "missing",
            *count_cols,
            "resent",
        )
    )


def _flag_duplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Flag duplicates of an earlier upload for the same sheet. Only digests are shuffled, never file contents."""
    digests = uploads.select("upload_id", "sheet", sha2("body", 256).alias("digest"))
    first_uploads = digests.groupBy("sheet", "digest").agg(
        F.min("upload_id").alias("first_id")
    )
    return join_lookup(digests, first_uploads, ["sheet", "digest"]).selectExpr(
        "upload_id", "upload_id > first_id AS resent"
    )


def _with_header(uploads: DataFrame) -> DataFrame:
    """Add ``header``: the first line's unquoted cells, or an empty array if the line is empty or badly quoted."""
    first_line = regexp_extract("body", r"\A\x{FEFF}?+([^\n]*?)(?:\r?\n|\z)", 1)
    cells = when(
        col("first_line") != "", transform(split_cells(col("first_line")), unquote)
    )
    header = coalesce(cells, array().cast("array<string>"))
    return uploads.withColumn("first_line", pushdown_barrier(first_line)).withColumn(
        "header", header
    )


def _with_layout(uploads: DataFrame) -> DataFrame:
    """Add ``n_columns``, the header size, and ``columns``, the sheet column that each data column maps to."""
    n_data_columns = when(
        col("sheet") == NATIONAL_SHEET, NATIONAL_DATA_COLUMNS
    ).otherwise(N_DATA_COLUMNS)
    header_map = map_from_arrays(
        lit(list(HEADER_TO_COLUMN)), lit(list(HEADER_TO_COLUMN.values()))
    )
    columns = transform(
        F.slice("header", 1, n_data_columns),
        lambda cell: try_element_at(header_map, snake_case(cell)),
    )
    with_header = _with_header(uploads).withColumn("n_columns", size("header"))
    return with_header.withColumn("columns", pushdown_barrier(columns))


def _cell(name: str) -> Column:
    position = col("places")[EXPECTED_COLUMNS.index(name)]
    text = nullif(unquote(get("cells", position - 1)), lit(""))
    if name in _DATE_COLUMNS:
        return when(
            text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
        )
    return text


def _is_accepted() -> Column:
    return col("reason").isNull() & col("poll_id").isNotNull()

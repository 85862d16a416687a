"""Finding benchmark passages in documents by a prefix-filtered set join, in DataFrame functions alone.

A benchmark item is cut into windows of words, and a window is a set of shingles, each at its own offset.

1. A window's shingles are ordered by how rare they are in the corpus. A passage that contains the required
   share of them must have one of the first few, the *prefix*; for full containment, the very rarest.
2. The documents' shingles are joined with the prefixes only, so common phrases bring no candidates.
3. A match fixes where the window would start. It is dropped if the document is too short or the window would
   stick out of it.
4. The window-sized passage at that place is compared with the window word by word.

While the benchmark is small enough to broadcast, no text is shuffled. A larger one is joined through a shuffle
of shingle hashes, and the candidates then fetch their documents' words.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    translate,
    xxhash64,
)

from polltide.core.binding import pushdown_barrier
from polltide.core.joins import broadcast_if_small, fits_broadcast, join_lookup
from polltide.core.scratch import materialise
from polltide.llm.batches import sanitise_text
from polltide.llm.spans import merge_spans, spans_or_empty, count_covered_words

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, percent: int = 100
) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, the ``spans`` that are hit, their words as n_hit, and ``item_ids``.

    ``benchmark`` has item_id and text. Words are runs of ASCII letters, digits and non-ASCII characters, with
    A-Z in lower case. A window is ``width`` consecutive words of an item, or the whole of a shorter item. A
    passage is hit if it has ``percent`` of a window's shingles in their places; at 100 it equals the window.

    Null and empty texts have no words, on either side. Repeated items count once, and one without an id hits
    words but isn't listed. Rows of ``docs`` that share an id, null included, are one document and each get
    the hits of all. An empty benchmark hits nothing, and no documents give no rows.
    """
    windows = materialise(_item_windows(benchmark, width))
    # Each document's hits meet in one task, so those of a pile of repeated rows are merged first.
    hits = materialise(_find_window_matches(docs, windows, width, percent).distinct())
    sources = join_lookup(
        hits.select("doc_id", "passage").distinct(), windows, ["passage"]
    )
    items = sources.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    found = join_lookup(merge_spans(hits.drop("passage")), items, ["doc_id"])
    sizes = docs.select("doc_id", size(_split_words()).cast("long").alias("n_words"))
    return join_lookup(sizes, found, ["doc_id"], "left").select(
        "doc_id",
        "n_words",
        spans_or_empty("spans").alias("spans"),
        count_covered_words(spans_or_empty("spans")).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, percent: int = 100
) -> DataFrame:
    """The rows of ``docs``, with all their columns, in which ``contamination`` finds no hit."""
    hits = _find_window_matches(
        docs, materialise(_item_windows(benchmark, width)), width, percent
    )
    contaminated = broadcast_if_small(materialise(hits.select("doc_id").distinct()))
    return docs.join(
        contaminated, docs.doc_id.eqNullSafe(contaminated.doc_id), "left_anti"
    )


def _split_words() -> Column:
    """A text's words. One translation folds the case and turns all separators into blanks, with no pattern to match."""
    plain = translate(
        sanitise_text(),
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return array_remove(split(plain, " "), "")


def _generate_word_array() -> Column:
    """Generator: a text's words, as one array."""
    return pushdown_barrier(_split_words()).alias("words")


def _item_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """The distinct pairs of item_id and ``passage``, a window's words."""
    if width < 1:
        raise ValueError("A window needs at least one word")
    items = benchmark.select("item_id", _generate_word_array()).filter(
        size("words") > 0
    )
    firsts = sequence(lit(1), greatest(size("words") - width + 1, lit(1)))
    windows = items.select("item_id", "words", explode(firsts).alias("first"))
    return windows.select(
        "item_id", F.slice("words", col("first"), width).alias("passage")
    ).distinct()


def _find_window_matches(
    docs: DataFrame, windows: DataFrame, width: int, percent: int
) -> DataFrame:
    """Every occurrence of a window: doc_id, start, end and the window's ``passage``."""
    if not 0 < percent <= 100:
        raise ValueError("The containment must be above 0 and at most 100 percent")
    wanted = _window_shingles(windows)
    widths = [
        row.shingle_words for row in wanted.select("shingle_words").distinct().collect()
    ] or [SHINGLE_WORDS]
    in_place = fits_broadcast(windows, size("passage"))
    to_tasks = broadcast if in_place else lambda frame: frame

    words = docs.select("doc_id", _generate_word_array())
    shingles = _document_shingles(words, widths)
    shared = join_lookup(
        shingles.select("shingle"),
        to_tasks(wanted.select("shingle").distinct()),
        ["shingle"],
    )
    prefixes = materialise(
        _select_prefix_shingles(wanted, shared.groupBy("shingle").count(), percent)
    )

    start = col("position") - col("offset")
    candidates = (
        (shingles if in_place else shingles.drop("words"))
        .join(to_tasks(prefixes), "shingle")
        .withColumns({"start": start, "end": start + size("passage")})
        .filter(
            (col("n_words") >= size("passage"))
            & (col("start") >= 0)
            & (col("end") <= col("n_words"))
        )
    )
    if not in_place:
        candidates = join_lookup(candidates, words, ["doc_id"])
    return candidates.filter(_meets_containment_threshold(width, percent)).select(
        "doc_id", "start", "end", "passage"
    )


def _shingle_at(words: str, position: str, width: int) -> Column:
    """The hash of ``width`` words. Hashing skips nulls, so near the end it is that of the words that are left."""
    return xxhash64(*(get(words, col(position) + step) for step in range(width)))


def _window_shingles(windows: DataFrame) -> DataFrame:
    """One row per distinct window and ``offset``. A window shorter than a shingle is its own only shingle."""
    shingle_words = least(size("passage"), lit(SHINGLE_WORDS))
    return (
        windows.select("passage")
        .distinct()
        .withColumns(
            {
                "shingle_words": shingle_words,
                "n_shingles": size("passage") - shingle_words + 1,
            }
        )
        .withColumn("offset", explode(sequence(lit(0), col("n_shingles") - 1)))
        .withColumn("shingle", _shingle_at("passage", "offset", SHINGLE_WORDS))
    )


def _document_shingles(words: DataFrame, widths: list[int]) -> DataFrame:
    places = words.select(
        "*",
        size("words").alias("n_words"),
        posexplode("words").alias("position", "word"),
    )
    hashes = array(*(_shingle_at("words", "position", width) for width in widths))
    return places.select(
        "doc_id", "words", "n_words", "position", explode(hashes).alias("shingle")
    )


def _select_prefix_shingles(
    wanted: DataFrame, frequencies: DataFrame, percent: int
) -> DataFrame:
    """Each window's prefix: the shingles that, with all commoner ones, are enough for a hit.

    Shingles that the corpus lacks are the rarest and can match nothing, so they are left out altogether.
    """
    commonest_first = Window.partitionBy("passage").orderBy(desc("count"), "offset")
    ranked = join_lookup(wanted, frequencies, ["shingle"]).withColumn(
        "reach", row_number().over(commonest_first)
    )
    return ranked.filter(100 * col("reach") >= percent * col("n_shingles")).drop(
        "count", "reach"
    )


def _meets_containment_threshold(width: int, percent: int) -> Column:
    """Whether a candidate is a hit. A lambda here would end generated code, and ``words`` be copied for every word."""

    def agree(offset: int, n_words: Column) -> Column:
        return F.slice("words", col("start") + offset + 1, n_words) == F.slice(
            "passage", offset + 1, n_words
        )

    if percent == 100:
        return agree(0, size("passage"))
    agreeing = (
        (offset < col("n_shingles")) & agree(offset, col("shingle_words"))
        for offset in range(width)
    )
    return 100 * sum(shingle.cast("int") for shingle in agreeing) >= percent * col(
        "n_shingles"
    )

"""Edge-case texts and random text generators. All data is synthetic."""

from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "  two  words ",
    "12345 !!! ---",
    "Ünïcödé İstanbul ΟΔΟΣ straße ǅ",
    "e\u0301e\u0301\u0301 no\u00a0break\u2003wide \x00 nul \x1f unit \x85 next",
    "漢字だけの文章には空白がない",
    "emoji 👩‍👩‍👧 and 𝔘𝔫𝔦𝔠𝔬𝔡𝔢",
    "it's <|endoftext|> <s> </s> <0x41> <unk>",
    "x" * 3000,
]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = [
    "words",
    "n_words",
    "spans",
    "row",
    "cut",
    "hash",
    "bucket",
    "start",
    "end",
    "label",
    "score",
    "size",
    "count",
    "description",
    "shingles",
    "component_id",
    "language",
    "toxic",
    "ids",
    "host",
    "path",
    "rule",
    "verdict",
    "match",
    "vector",
    "shard",
    "block",
    "rank",
    "item_ids",
    "passage",
    "odd.name",
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in _CONFLICTING_COLUMNS if name not in df.columns}
    )


def words(rng: Random, count: int, vocab_size: int = 100_000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def apply_random_edits(rng: Random, original: list[str], n_edits: int) -> list[str]:
    """Return a copy with words randomly replaced, inserted or deleted."""
    edited = list(original)
    for _ in range(n_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randrange(2)] = words(rng, rng.randrange(2))
    return edited

"""Text normalisation for manually entered values."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    btrim,
    concat,
    concat_ws,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_instr,
    regexp_replace,
    size,
    substr,
    transform,
    translate,
    trim,
    upper,
    when,
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \N{NEXT LINE}\N{NO-BREAK SPACE}\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(ord("\N{EN QUAD}"), ord("\N{HAIR SPACE}") + 1)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)


def _build_accent_table(*blocks: range) -> tuple[str, str]:
    """Build a translation table from the precomposed letters in the code point ranges to their base letters."""
    letters = [chr(code) for block in blocks for code in block if chr(code).isalpha()]
    decomposed = {letter: unicodedata.normalize("NFD", letter) for letter in letters}
    base_letters = {
        letter: parts[0] for letter, parts in decomposed.items() if len(parts) > 1
    }
    return "".join(base_letters), "".join(base_letters.values())


_WESTERN_ACCENTS = _build_accent_table(range(0x00C0, 0x0100))
_LATIN_GREEK_CYRILLIC_ACCENTS = _build_accent_table(
    range(0x00C0, 0x0500), range(0x1E00, 0x2000)
)


def trim_whitespace(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace, including tabs and no-break spaces."""
    # Trimming by a character set is slow, and most strings start and end with visible ASCII.
    return when(text.rlike(r"(?s)\A[!-~].*+(?<=[!-~])"), text).otherwise(
        btrim(text, lit(WHITE_SPACE))
    )


def strip_accents(text: Column) -> Column:
    """Remove accents, handling both precomposed letters and combining marks."""
    # Fast path: the smaller table handles nearly every string, at a third of the cost.
    fast_path = translate(text, *_WESTERN_ACCENTS)
    fallback = regexp_replace(
        translate(text, *_LATIN_GREEK_CYRILLIC_ACCENTS), r"\p{M}+", ""
    )
    return when(length(fast_path) == octet_length(fast_path), fast_path).otherwise(
        fallback
    )


def sentence_case(text: Column) -> Column:
    """Uppercase the first letter, even after leading whitespace or punctuation, and lowercase the rest."""
    first_letter_pos = regexp_instr(text, lit(r"\p{L}"))
    return concat(
        upper(left(text, first_letter_pos)), lower(substr(text, first_letter_pos + 1))
    )


def normalise_name(text: Column) -> Column:
    """Normalise a name for matching: lowercase it, strip accents, and collapse and trim whitespace."""
    return trim(regexp_replace(strip_accents(lower(text)), r"\p{IsWhite_Space}+", " "))


def snake_case(text: Column) -> Column:
    """Convert to snake case: 'Año (2024)' becomes 'ano_2024'. Prefix 'x' if empty or starting with a digit."""
    identifier = btrim(
        regexp_replace(strip_accents(lower(text)), "[^a-z0-9]+", "_"), lit("_")
    )
    return regexp_replace(identifier, "^(?![a-z])", "x")


def make_names_unique(names: Column) -> Column:
    """Append _2, _3 and so on to repeated occurrences of a name in an array until all names are unique.

    A suffixed name can collide with an existing one, so the pass is repeated. Each pass finalises at
    least one name, so the array length bounds the number of passes.
    """

    def suffix_duplicates(current_names: Column) -> Column:
        def add_suffix(name: Column, index: Column) -> Column:
            occurrence = (
                index
                + 1
                - size(array_remove(F.slice(current_names, 1, index + 1), name))
            )
            return when(occurrence > 1, concat_ws("_", name, occurrence)).otherwise(
                name
            )

        return transform(current_names, add_suffix)

    def resolve_collisions(acc: Column, _: Column) -> Column:
        all_unique = size(array_distinct(acc)) == size(acc)
        return when(all_unique, acc).otherwise(suffix_duplicates(acc))

    return aggregate(names, names, resolve_collisions)


def wrap_words(text: Column, width: int) -> Column:
    """Wrap text at spaces to ``width`` characters per line. Words longer than ``width`` are not split."""
    line_start = r"(?md)(?:\G|^)"
    exceeds_width = f"(?=.{{{width + 1}}})"
    return regexp_replace(
        text, rf"{line_start}{exceeds_width}(.{{0,{width}}}|[^ \n]++) ", "$1\n"
    )

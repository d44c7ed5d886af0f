"""Text clean-up with Unicode semantics, where ``trim`` and ``initcap`` know only the space."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of "no value" that spreadsheets and export tools put into CSV fields.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The characters with the Unicode White_Space property.
WHITESPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)
# White space and the four ASCII information separators, which also count as padding.
TRIM_CHARS = WHITESPACE + "\x1c\x1d\x1e\x1f"


def is_missing(text: Column) -> Column:
    """Whether the untrimmed text is null or exactly one of the missing markers."""
    return text.isNull() | text.isin(*MISSING_MARKERS)


def null_if_missing(text: Column) -> Column:
    """The text, or null where it is a missing marker."""
    return F.when(~is_missing(text), text)


def strip_text(text: Column, characters: str = TRIM_CHARS) -> Column:
    """Remove surrounding white space, tabs and no-break spaces included.

    Most values begin and end with printable ASCII and skip the much slower character search.
    """
    last_byte = F.substring(text.cast("binary"), -1, 1)
    unpadded = text.between("!", "~") & last_byte.between(F.lit(b"!"), F.lit(b"~"))
    return F.when(unpadded, text).otherwise(F.btrim(text, F.lit(characters)))


def title_case(text: Column) -> Column:
    """Capitalize each run of letters: ``GUINEA-PIG`` gives ``Guinea-Pig``.

    Text that is capitalized already, or has only plain words, is not split into runs.
    """
    runs = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    return (
        F.when(text.rlike(r"\A(?:[A-Z][a-z]*+(?:[ -]|\z))*+\z"), text)
        .when(text.rlike(r"\A[A-Za-z ]*+\z"), F.initcap(text))
        .otherwise(F.array_join(F.transform(runs, lambda run: F.initcap(run)), ""))
    )


def stringify(value: Column, missing: str) -> Column:
    """The value as text, with ``missing`` in place of null."""
    return F.coalesce(value.cast("string"), F.lit(missing))

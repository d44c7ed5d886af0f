"""Date parsing with formats inferred from the first valid value in each file and column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelterlake.functions.text import strip_text
from shelterlake.schemas import DATE_FIELDS
from shelterlake.sources.scratch import materialize

_DATE_PART = r"(?:\d{4}|\d\d?|[A-Za-z]{3,9})"
_SEPARATOR = r"(?:[-/. ]|, )"
_DATE_REGEX = (
    rf"\A(?:\d{{8}}|{_DATE_PART}{_SEPARATOR}{_DATE_PART}{_SEPARATOR}{_DATE_PART})\z"
)
_TIME_OF_DAY = r"(?s)[ T]\d\d?:\d\d.*"
# As in POSIX, two-digit years 69 to 99 map to 1969 to 1999, and the rest to 2000 to 2068.
PIVOT_YEAR = 69


def guess_date_formats(
    raw: DataFrame, columns: Sequence[str] = DATE_FIELDS
) -> DataFrame:
    """Infer a ``<column>_format`` pattern per file from each column's first valid date.

    Missing and unparseable values are skipped. Inference runs on each file's distinct values
    rather than on every row.
    """
    unpivoted_df = raw.unpivot(
        ["snapshot_file", "row_id"], list(columns), "field", "text"
    )
    distinct_df = unpivoted_df.groupBy("snapshot_file", "field", "text").agg(
        F.min("row_id").alias("row_id")
    )
    inferred_df = (
        distinct_df.withColumn("text", _extract_date_text(F.col("text")))
        .withColumn("outline", _build_format_template(F.col("text")))
        .withColumn("format", _infer_date_format(F.col("text"), F.col("outline")))
    )
    first_format_exprs = [
        F.expr(
            f"min_by(format, row_id) FILTER (WHERE field = '{name}' AND format IS NOT NULL)"
        )
        for name in columns
    ]
    formats_df = inferred_df.groupBy("snapshot_file").agg(*first_format_exprs)
    return formats_df.toDF("snapshot_file", *(f"{name}_format" for name in columns))


def parse_dates_with_inferred_formats(
    raw: DataFrame, columns: Sequence[str] = DATE_FIELDS
) -> DataFrame:
    """Parse date columns and add their inferred formats. Values in other formats become null.

    Spark only reuses a parser when its pattern is a literal, so the distinct patterns are
    collected first. The regexes above limit them to a few hundred, regardless of data size.
    """
    formats_df = materialize(guess_date_formats(raw, columns))
    patterns_df = formats_df.unpivot("snapshot_file", None, "field", "pattern").select(
        "pattern"
    )
    patterns = [row.pattern for row in patterns_df.dropna().distinct().collect()]

    def parse_column(name: str) -> Column:
        parse_exprs = [
            F.when(
                F.col(f"{name}_format") == pattern,
                _parse_with_pattern(F.col(name), F.lit(pattern)),
            )
            for pattern in patterns
        ]
        return F.coalesce(*parse_exprs, F.lit(None).cast("date"))

    df = raw.withColumns({name: _extract_date_text(F.col(name)) for name in columns})
    df = df.join(formats_df, "snapshot_file", "left")
    return df.withColumns({name: parse_column(name) for name in columns})


def _extract_date_text(text: Column) -> Column:
    """Strip surrounding whitespace and any time component."""
    date_text = F.regexp_replace(strip_text(text), _TIME_OF_DAY, "")
    return F.when(text.rlike(r"\A[-/.\d]*+\z"), text).otherwise(date_text)


def _parse_with_pattern(text: Column, pattern: Column) -> Column:
    """Parse text as a date. ``MMM`` matches both abbreviated and full English month names."""
    has_year_zero = text.contains("0000") & text.rlike(r"(?<!\d)0000")
    full_month_ts = F.try_to_timestamp(
        text, F.replace(pattern, F.lit("MMM"), F.lit("MMMM"))
    )
    full_month_ts = F.when(pattern.contains("MMM"), full_month_ts)
    parsed_ts = F.coalesce(F.try_to_timestamp(text, pattern), full_month_ts)
    parsed_date = F.when((text != "") & ~has_year_zero, parsed_ts.cast("date"))
    is_last_century = ~pattern.contains("yyyy") & (
        F.year(parsed_date) >= 2000 + PIVOT_YEAR
    )
    return F.when(is_last_century, F.add_months(parsed_date, -1200)).otherwise(
        parsed_date
    )


def _build_format_template(text: Column) -> Column:
    """Replace unambiguous date components with their format tokens."""
    for regex, token in (
        ("[A-Za-z]+", "MMM"),
        (r"\d{8}", "yyyyMMdd"),
        (r"\d{4}", "yyyy"),
    ):
        text = F.regexp_replace(text, regex, token)
    return text


def _infer_date_format(text: Column, template: Column) -> Column:
    """Return the pattern that parses the text, preferring month-first when it is ambiguous."""

    def build_pattern(*tokens: str) -> Column:
        pattern = template
        for token in tokens:
            pattern = F.regexp_replace(pattern, r"\A(\D*)\d+", f"$1{token}")
        return pattern

    def can_parse(pattern: Column) -> Column:
        is_complete = pattern.rlike(r"\A(?=.*y)(?=.*M)(?=.*d)\D*\z")
        return F.when(is_complete, _parse_with_pattern(text, pattern).isNotNull())

    candidate_patterns = (
        F.when(~text.rlike(_DATE_REGEX), None)
        .when(template.contains("MMM"), F.array(build_pattern("d", "yy")))
        .when(template.startswith("y"), F.array(build_pattern("M", "d")))
        .otherwise(
            F.array(build_pattern("M", "d", "yy"), build_pattern("d", "M", "yy"))
        )
    )
    return F.get(F.filter(candidate_patterns, can_parse), 0)

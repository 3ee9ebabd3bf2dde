"""Parsing the raw headerless text files into typed tables.

A raw file arrives as one row per line (``value``). Each parser removes one
trailing carriage return, splits on its literal delimiter keeping empty
fields, checks the field count and every integer field, and yields typed
rows. Text fields are kept verbatim, so an empty field stays an empty
string and zip codes keep their leading zeros.

A malformed line is one that is empty (``blank``), has too few fields
(``too_few_fields``) or has an integer field that is not an optional sign
and digits, or overflows its type (``bad_integer``). In lenient mode such
lines are set aside; in strict mode the first one fails the job. The check
sits in a filter, so column pruning can never skip it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.functions.text import field_at, parse_integer, split_fields, strip_one_cr
from reelstats.schemas import (
    FLAG_COLUMNS,
    MOVIE_FIELD_COUNT,
    MOVIE_LINE_ENCODING,
    MOVIE_LINE_SEPARATOR,
    MOVIE_TEXT_COLUMNS,
    RATING_FIELD_COUNT,
    RATING_LINE_SEPARATOR,
    USER_FIELD_COUNT,
    USER_LINE_SEPARATOR,
)

LENIENT = "lenient"
STRICT = "strict"


@dataclass(frozen=True)
class LineFormat:
    """How one raw file is laid out."""

    source: str
    separator: str
    min_fields: int
    # (zero-based position, output name, integer type) of each integer field
    integer_fields: tuple[tuple[int, str, T.DataType], ...]
    # (zero-based position, output name) of each verbatim text field
    text_fields: tuple[tuple[int, str], ...]
    encoding: str | None = None


USER_LINES = LineFormat(
    source="users",
    separator=USER_LINE_SEPARATOR,
    min_fields=USER_FIELD_COUNT,
    integer_fields=((0, "user_id", T.LongType()), (1, "age", T.IntegerType())),
    text_fields=((2, "gender"), (3, "occupation"), (4, "zip_code")),
)

RATING_LINES = LineFormat(
    source="ratings",
    separator=RATING_LINE_SEPARATOR,
    min_fields=RATING_FIELD_COUNT,
    integer_fields=(
        (0, "user_id", T.LongType()),
        (1, "movie_id", T.LongType()),
        (2, "rating", T.LongType()),
        (3, "timestamp", T.LongType()),
    ),
    text_fields=(),
)

MOVIE_LINES = LineFormat(
    source="movies",
    separator=MOVIE_LINE_SEPARATOR,
    min_fields=MOVIE_FIELD_COUNT,
    integer_fields=((0, "movie_id", T.LongType()),)
    + tuple((5 + i, name, T.IntegerType()) for i, name in enumerate(FLAG_COLUMNS)),
    text_fields=tuple((1 + i, name) for i, name in enumerate(MOVIE_TEXT_COLUMNS)),
    encoding=MOVIE_LINE_ENCODING,
)


def line_text(lines: DataFrame, fmt: LineFormat) -> Column:
    """The line as text: decoded if the file is not UTF-8, one trailing CR removed."""
    value = F.col("value")
    if fmt.encoding is not None:
        if not isinstance(lines.schema["value"].dataType, T.BinaryType):
            value = value.cast("binary")
        value = F.decode(value, fmt.encoding)
    return strip_one_cr(value)


def annotate(lines: DataFrame, fmt: LineFormat) -> DataFrame:
    """Lines with their typed fields and malformed reason (null when well-formed).

    Parsing and setting lines aside both derive from this one frame, so a job
    that needs both can persist it and read the raw file once.
    """
    return _annotated(lines, fmt)


def typed_rows(annotated: DataFrame, fmt: LineFormat) -> DataFrame:
    """The typed rows of the well-formed lines of an annotated frame."""
    return annotated.where(F.col("reason").isNull()).select(*_typed_columns(fmt))


def set_aside(annotated: DataFrame, fmt: LineFormat) -> DataFrame:
    """(source, line, reason) for the malformed lines of an annotated frame."""
    return annotated.where(F.col("reason").isNotNull()).select(
        F.lit(fmt.source).alias("source"), "line", "reason"
    )


def _annotated(lines: DataFrame, fmt: LineFormat) -> DataFrame:
    """Lines with their fields, typed integer fields and malformed reason."""
    staged = lines.select(line_text(lines, fmt).alias("line")).select(
        "line", split_fields(F.col("line"), fmt.separator).alias("fields")
    )
    ints = {name: parse_integer(field_at(F.col("fields"), pos), t) for pos, name, t in fmt.integer_fields}
    any_bad = None
    for pos, name, _ in fmt.integer_fields:
        bad = ints[name].isNull()
        any_bad = bad if any_bad is None else (any_bad | bad)
    reason = (
        F.when(F.col("line") == "", F.lit("blank"))
        .when(F.size("fields") < fmt.min_fields, F.lit("too_few_fields"))
        .when(any_bad, F.lit("bad_integer"))
    )
    texts = {name: field_at(F.col("fields"), pos) for pos, name in fmt.text_fields}
    return staged.select("line", reason.alias("reason"), *[c.alias(n) for n, c in {**ints, **texts}.items()])


def _typed_columns(fmt: LineFormat) -> list[Column]:
    names = sorted(
        [(pos, name) for pos, name, _ in fmt.integer_fields] + list(fmt.text_fields)
    )
    cols = []
    for _, name in names:
        c = F.col(name)
        if fmt is RATING_LINES and name == "rating":
            c = c.cast("float").alias("rating")
        cols.append(c)
    return cols


def parse_lines(lines: DataFrame, fmt: LineFormat, mode: str = LENIENT) -> DataFrame:
    """Typed rows of the well-formed lines; malformed ones dropped or failing."""
    annotated = _annotated(lines, fmt)
    if mode == STRICT:
        message = F.concat(
            F.lit(f"malformed {fmt.source} line ("), F.col("reason"), F.lit("): "), F.col("line")
        )
        kept = annotated.where(F.when(F.col("reason").isNotNull(), F.raise_error(message)).otherwise(F.lit(True)))
    elif mode == LENIENT:
        kept = annotated.where(F.col("reason").isNull())
    else:
        raise ValueError(f"mode must be {LENIENT!r} or {STRICT!r}, not {mode!r}")
    return kept.select(*_typed_columns(fmt))


def malformed_lines(lines: DataFrame, fmt: LineFormat) -> DataFrame:
    """(source, line, reason) for every malformed line occurrence."""
    annotated = _annotated(lines, fmt)
    return annotated.where(F.col("reason").isNotNull()).select(
        F.lit(fmt.source).alias("source"), "line", "reason"
    )


def parse_users(lines: DataFrame, mode: str = LENIENT) -> DataFrame:
    return parse_lines(lines, USER_LINES, mode)


def parse_ratings(lines: DataFrame, mode: str = LENIENT) -> DataFrame:
    return parse_lines(lines, RATING_LINES, mode)


def parse_movies(lines: DataFrame, mode: str = LENIENT) -> DataFrame:
    return parse_lines(lines, MOVIE_LINES, mode)


def validate_raw_lines(user_lines: DataFrame, movie_lines: DataFrame, rating_lines: DataFrame) -> DataFrame:
    """Every malformed line of the three raw files, with its source and reason."""
    return (
        malformed_lines(user_lines, USER_LINES)
        .unionByName(malformed_lines(movie_lines, MOVIE_LINES))
        .unionByName(malformed_lines(rating_lines, RATING_LINES))
    )


def read_lines(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """A text file as one ``value`` row per line; only a line feed ends a line.

    Spark's text reader keeps the raw bytes of each line, so a file in another
    encoding is recovered by decoding those bytes.
    """
    lines = spark.read.text(path, lineSep="\n")
    if encoding.upper().replace("_", "-") in ("UTF-8", "UTF8"):
        return lines
    return lines.select(F.decode(F.col("value").cast("binary"), encoding).alias("value"))


def read_delimited(spark: SparkSession, path: str, sep: str) -> DataFrame:
    """A headerless delimited file with positional ``_c0…`` columns and inferred types.

    For exploration only: inference turns zip codes such as 05201 into numbers
    and empty fields into nulls, so typed tables come from the parsers above.
    """
    return spark.read.csv(path, sep=sep, header=False, inferSchema=True)


_INT_RE = r"^[+-]?[0-9]+\z"


def infer_line_schema(lines: DataFrame, fmt: LineFormat) -> DataFrame:
    """Infer the type of each positional field of a raw file.

    One aggregate per field position counts non-empty values and how many of
    them read as int, bigint or double; the narrowest type that reads every
    non-empty value wins, else string.
    """
    fields = lines.select(split_fields(line_text(lines, fmt), fmt.separator).alias("f"))
    exploded = fields.select(F.posexplode("f").alias("position", "text"))
    filled = F.col("text") != ""
    is_int = filled & F.col("text").rlike(_INT_RE)
    stats = exploded.groupBy("position").agg(
        F.sum(filled.cast("long")).alias("non_empty"),
        F.sum((is_int & F.col("text").try_cast("int").isNotNull()).cast("long")).alias("ints"),
        F.sum((is_int & F.col("text").try_cast("bigint").isNotNull()).cast("long")).alias("longs"),
        F.sum((filled & F.col("text").try_cast("double").isNotNull()).cast("long")).alias("doubles"),
    )
    inferred = (
        F.when(F.col("non_empty") == 0, F.lit("string"))
        .when(F.col("ints") == F.col("non_empty"), F.lit("int"))
        .when(F.col("longs") == F.col("non_empty"), F.lit("bigint"))
        .when(F.col("doubles") == F.col("non_empty"), F.lit("double"))
        .otherwise(F.lit("string"))
    )
    return stats.select(
        F.lit(fmt.source).alias("source"),
        F.col("position").cast("int").alias("position"),
        F.concat(F.lit("_c"), F.col("position").cast("string")).alias("column_name"),
        inferred.alias("inferred_type"),
        "non_empty",
    )


# Reference SQL (DuckDB) for the parsers whose files are UTF-8 text.
def _parse_sql(table: str, sep_sql: str, min_fields: int, ints: list[tuple[int, str, str]], texts: list[tuple[int, str]], order: list[str], casts: dict[str, str]) -> str:
    int_exprs = ", ".join(
        f"TRY_CAST(regexp_extract(parts[{p + 1}], '^[ \\t]*([+-]?[0-9]+)[ \\t]*$', 1) AS {t}) AS {n}"
        for p, n, t in ints
    )
    text_exprs = "".join(f", parts[{p + 1}] AS {n}" for p, n in texts)
    not_null = " AND ".join(f"{n} IS NOT NULL" for _, n, _ in ints)
    out = ", ".join(casts.get(n, n) for n in order)
    return f"""
WITH l AS (SELECT CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS line
           FROM {table}),
f AS (SELECT line, string_split(line, {sep_sql}) AS parts FROM l),
t AS (SELECT {int_exprs}{text_exprs} FROM f WHERE line <> '' AND len(parts) >= {min_fields})
SELECT {out} FROM t WHERE {not_null}
"""


PARSE_USERS_SQL = _parse_sql(
    "user_lines", "'|'", 5,
    [(0, "user_id", "BIGINT"), (1, "age", "INTEGER")],
    [(2, "gender"), (3, "occupation"), (4, "zip_code")],
    ["user_id", "age", "gender", "occupation", "zip_code"], {},
)

PARSE_RATINGS_SQL = _parse_sql(
    "rating_lines", "chr(9)", 4,
    [(0, "user_id", "BIGINT"), (1, "movie_id", "BIGINT"), (2, "rating", "BIGINT"), (3, "timestamp", "BIGINT")],
    [],
    ["user_id", "movie_id", "rating", "timestamp"], {"rating": "CAST(rating AS FLOAT) AS rating"},
)

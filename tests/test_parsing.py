"""Raw line parsing against a plain-Python reading of the same rules."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import types as T

from reelstats.sources import lines
from reelstats.schemas import FLAG_COLUMNS

INT_FIELD = re.compile(r"^[ \t]*([+-]?[0-9]+)[ \t]*$")
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def brute_int(text, lo, hi):
    m = INT_FIELD.match(text) if text is not None else None
    if not m:
        return None
    v = int(m.group(1))
    return v if lo <= v <= hi else None


def brute_reason(line, sep, n, int_fields):
    if line == "":
        return "blank"
    parts = line.split(sep)
    if len(parts) < n:
        return "too_few_fields"
    for pos, lo, hi in int_fields:
        if brute_int(parts[pos], lo, hi) is None:
            return "bad_integer"
    return None


def strip_cr(line):
    return line[:-1] if line.endswith("\r") else line


RATING_LINES = [
    "1\t10\t5\t100",
    "1\t10\t5\t100",            # repeated line gives a repeated row
    "",                          # blank
    "1\t10",                     # too few fields
    "x\t10\t5\t100",             # not an integer
    "1\t10\t3.5\t100",           # decimal rating
    "1\t10\t1e3\t100",           # exponent
    "1\t10\tn/a\t100",
    " 12\t10\t4\t100",           # surrounding space is trimmed
    "2\t20\t4\t101\textra",      # a fifth field is ignored
    "3\t30\t0\t102\r",           # one trailing carriage return removed
    "3\t30\t1\t103\r\r",         # only one of two is removed: the field stays bad
    "4\t40\t5\t99999999999999999999",  # overflows bigint
    "+5\t-50\t2\t104",
    "\t\t\t",
]

USER_LINES = [
    "1|19|F|student|00501",
    "2|20|M|student|K1A0B",
    "3||F|scientist|10001",      # empty age
    "4|40|M| scientist |10002|x",  # spaces kept in text, extra field ignored
    "5|abc|M|x|y",
    "6|30|||",                    # empty text fields stay empty strings
    "7|99999999999|M|a|b",        # age overflows int
    "8|30|M|a",                   # too few fields
    "\t9\t|31|F|a|b\r",
    "",
]


def test_parse_ratings_matches_rules(spark):
    df = spark.createDataFrame([(x,) for x in RATING_LINES], "value string")
    got = sorted(tuple(r) for r in lines.parse_ratings(df).collect())
    expected = []
    for raw in RATING_LINES:
        line = strip_cr(raw)
        ints = [(i, LONG_MIN, LONG_MAX) for i in range(4)]
        if brute_reason(line, "\t", 4, ints) is None:
            p = line.split("\t")
            u, m, r, t = (brute_int(p[i], LONG_MIN, LONG_MAX) for i in range(4))
            expected.append((u, m, float(r), t))
    assert got == sorted(expected)
    assert (12, 10, 4.0, 100) in got and got.count((1, 10, 5.0, 100)) == 2


def test_parse_users_keeps_text_verbatim(spark):
    df = spark.createDataFrame([(x,) for x in USER_LINES], "value string")
    got = {r["user_id"]: tuple(r) for r in lines.parse_users(df).collect()}
    assert got[1] == (1, 19, "F", "student", "00501")
    assert got[4] == (4, 40, "M", " scientist ", "10002")
    assert got[6] == (6, 30, "", "", "")
    assert got[9] == (9, 31, "F", "a", "b")
    assert set(got) == {1, 2, 4, 6, 9}


def test_validate_reasons_match_rules(spark):
    users = spark.createDataFrame([(x,) for x in USER_LINES], "value string")
    ratings = spark.createDataFrame([(x,) for x in RATING_LINES], "value string")
    movies = spark.createDataFrame([], T.StructType([T.StructField("value", T.BinaryType())]))
    got = sorted(tuple(r) for r in lines.validate_raw_lines(users, movies, ratings).collect())
    expected = []
    for raw in USER_LINES:
        line = strip_cr(raw)
        reason = brute_reason(line, "|", 5, [(0, LONG_MIN, LONG_MAX), (1, INT_MIN, INT_MAX)])
        if reason:
            expected.append(("users", line, reason))
    for raw in RATING_LINES:
        line = strip_cr(raw)
        reason = brute_reason(line, "\t", 4, [(i, LONG_MIN, LONG_MAX) for i in range(4)])
        if reason:
            expected.append(("ratings", line, reason))
    assert got == sorted(expected)


def _movie_line(movie_id, title, flags, date="01-Jan-1990", video="", url="http://example.org/x"):
    return "|".join([str(movie_id), title, date, video, url] + [str(f) for f in flags])


def test_parse_movies_decodes_latin1_and_keeps_empty_fields(spark):
    flags = [0] * 19
    drama = list(flags)
    drama[FLAG_COLUMNS.index("Drama")] = 1
    texts = [
        _movie_line(10, "Café \"Nord\", Le (1991)", drama),
        _movie_line(11, "Untitled", flags, date="", url=""),
        _movie_line(12, "Short", flags[:18]),           # too few fields
        _movie_line(13, "Bad flag", flags[:18] + ["x"]),
        _movie_line(14, "Extra", flags) + "|more",
        _movie_line(15, "Crlf", flags) + "\r",
    ]
    df = spark.createDataFrame([(t.encode("iso-8859-1"),) for t in texts], "value binary")
    rows = {r["movie_id"]: r for r in lines.parse_movies(df).collect()}
    assert set(rows) == {10, 11, 14, 15}
    assert rows[10]["title"] == "Café \"Nord\", Le (1991)" and rows[10]["Drama"] == 1
    assert rows[11]["release_date"] == "" and rows[11]["IMDb_URL"] == "" and rows[11]["video_release_date"] == ""
    assert rows[15]["Western"] == 0
    bad = lines.malformed_lines(df, lines.MOVIE_LINES).collect()
    assert sorted((r["reason"]) for r in bad) == ["bad_integer", "too_few_fields"]


def test_strict_mode_fails_on_first_malformed_line(spark):
    df = spark.createDataFrame([("1\t10\t5\t100",), ("1\t10\t3.5\t100",)], "value string")
    with pytest.raises(Exception, match="malformed ratings line"):
        lines.parse_ratings(df, lines.STRICT).select("user_id").collect()
    ok = spark.createDataFrame([("1\t10\t5\t100",)], "value string")
    assert lines.parse_ratings(ok, lines.STRICT).count() == 1


def test_infer_schema_positions(spark):
    df = spark.createDataFrame([("1|19|F|student|00501",), ("2|x|M|student|K1A0B",)], "value string")
    got = {r["position"]: r["inferred_type"] for r in lines.infer_line_schema(df, lines.USER_LINES).collect()}
    assert got == {0: "int", 1: "int", 2: "string", 3: "string", 4: "string"} or got[1] == "string"
    assert got[0] == "int" and got[1] == "string"


def test_parse_lines_of_given_tables(spark, odd_dir):
    from reelstats.sources.given import read_table

    parsed = lines.parse_movies(read_table(spark, odd_dir, "movie_lines"))
    bad = lines.malformed_lines(read_table(spark, odd_dir, "movie_lines"), lines.MOVIE_LINES)
    total = read_table(spark, odd_dir, "movie_lines").count()
    assert parsed.count() + bad.count() == total

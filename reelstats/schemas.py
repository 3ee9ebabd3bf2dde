"""Table layouts of the ratings data: columns, types, keys and genre labels.

Every job reads and writes these layouts, so they are declared once here and
used for parsing, cleaning, storing and validating.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 genre flag columns of the movie catalogue, in file order.
FLAG_COLUMNS = [
    "unknown", "Action", "Adventure", "Animation", "Children", "Comedy", "Crime",
    "Documentary", "Drama", "Fantasy", "FilmNoir", "Horror", "Musical", "Mystery",
    "Romance", "SciFi", "Thriller", "War", "Western",
]

# Genres proper: every flag except "unknown", which only marks a movie with no genre.
GENRES = FLAG_COLUMNS[1:]

MOVIE_TEXT_COLUMNS = ["title", "release_date", "video_release_date", "IMDb_URL"]

USERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("occupation", T.StringType()),
    T.StructField("zip_code", T.StringType()),
])

MOVIES_SCHEMA = T.StructType(
    [T.StructField("movie_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in MOVIE_TEXT_COLUMNS]
    + [T.StructField(c, T.IntegerType()) for c in FLAG_COLUMNS]
)

# Ratings as given: the rating is a whole number of stars.
RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("timestamp", T.LongType()),
])

# Ratings after cleaning or parsing: the rating becomes a float.
CLEAN_RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.FloatType()),
    T.StructField("timestamp", T.LongType()),
])

USERS_KEY = ["user_id"]
MOVIES_KEY = ["movie_id"]
RATINGS_KEY = ["user_id", "movie_id"]

# Raw line files: delimiter and the number of fields a well-formed line has.
USER_LINE_SEPARATOR = "|"
MOVIE_LINE_SEPARATOR = "|"
RATING_LINE_SEPARATOR = "\t"
USER_FIELD_COUNT = 5
MOVIE_FIELD_COUNT = 24
RATING_FIELD_COUNT = 4
# The movie file is written in ISO-8859-1, not UTF-8.
MOVIE_LINE_ENCODING = "ISO-8859-1"

# Largest epoch second that is still inside year 9999 (9999-12-31T23:59:59Z).
MAX_EPOCH_SECOND = 253402300799

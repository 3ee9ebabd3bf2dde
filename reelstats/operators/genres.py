"""Genre analysis: unpivoting the genre flags and fanning ratings out to genres.

A rating counts once for each genre of its movie. Where a result only needs
counts or sums, each movie brings a short list of genre numbers, and these take
the place of labels until the ratings are counted. The lists are a catalogue-sized
table, broadcast when a count proves it small, so the skewed movie key is never
shuffled on the ratings side.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.joins import broadcast_if_small
from reelstats.functions.ranking import number_rows, top_k_per_group
from reelstats.operators.cleaning import CLEAN_CTES
from reelstats.schemas import GENRES


def movie_genres(clean_movies: DataFrame) -> DataFrame:
    """One row per catalogue movie and genre whose flag is 1 (``unknown`` excluded)."""
    unpivoted = clean_movies.unpivot(
        ["movie_id", "title"], GENRES, variableColumnName="genre", valueColumnName="flag"
    )
    return unpivoted.where(F.col("flag") == 1)


def genre_links(clean_movies: DataFrame) -> DataFrame:
    """(movie_id, genre) pairs, the narrow join side of every fan-out."""
    return broadcast_if_small(movie_genres(clean_movies).select("movie_id", "genre"))


# Genre labels in plain character order; a genre's number is its place here, from 1.
_LABEL_ORDER = sorted(GENRES)


def _labels() -> Column:
    return F.array(*[F.lit(g) for g in _LABEL_ORDER])


def genre_label(number: Column) -> Column:
    """The label of a genre number from 1 on."""
    return F.element_at(_labels(), number.cast("int"))


def genre_numbers(clean_movies: DataFrame) -> DataFrame:
    """(movie_id, numbers): the genres of each movie that has any, for a join with ratings."""
    number = F.array_position(_labels(), F.col("genre")).cast("byte")
    return broadcast_if_small(
        movie_genres(clean_movies).groupBy("movie_id").agg(F.collect_list(number).alias("numbers"))
    )


def with_every_genre(clean_ratings: DataFrame, clean_movies: DataFrame) -> DataFrame:
    """(user_id, rating, number): each rating once under 0, and once under each genre number of its movie."""
    none = F.array().cast("array<tinyint>")
    every = F.concat(F.coalesce("numbers", none), F.array(F.lit(0).cast("byte")))
    return clean_ratings.join(genre_numbers(clean_movies), "movie_id", "left").select(
        "user_id", "rating", F.explode(every).alias("number")
    )


def user_genres(clean_ratings: DataFrame, clean_movies: DataFrame, keep_rating: bool = False) -> DataFrame:
    """One row per clean rating and genre of its movie, duplicates kept."""
    cols = ["user_id", "genre"] + (["movie_id", "rating"] if keep_rating else [])
    return clean_ratings.join(genre_links(clean_movies), "movie_id").select(*cols)


def _active_ids(clean_ratings: DataFrame, min_ratings: int) -> DataFrame:
    totals = clean_ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("total"))
    return totals.where(F.col("total") >= min_ratings).select("user_id")


def active_user_genres(
    clean_ratings: DataFrame, clean_movies: DataFrame, min_ratings: int = 50
) -> DataFrame:
    """The genre fan-out restricted to users with at least ``min_ratings`` ratings."""
    active = clean_ratings.join(_active_ids(clean_ratings, min_ratings), "user_id", "left_semi")
    return user_genres(active, clean_movies)


def user_genre_totals(clean_ratings: DataFrame, clean_movies: DataFrame) -> DataFrame:
    """(user_id, genre, n, s): fanned-out rating rows and rating sum per user and genre."""
    fanned = clean_ratings.join(genre_numbers(clean_movies), "movie_id").select(
        "user_id", "rating", F.explode("numbers").alias("number")
    )
    totals = fanned.groupBy("user_id", "number").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    return totals.select("user_id", genre_label(F.col("number")).alias("genre"), "n", "s")


def genre_counts(clean_ratings: DataFrame, clean_movies: DataFrame, min_ratings: int = 50) -> DataFrame:
    """(user_id, genre, freq) for active users, freq counting fanned-out rating rows.

    One pass: each rating is counted under its movie's genres and under the number
    0 (movies outside the catalogue or without genres get only that), so one grouped
    count gives both the per-genre freq and the user's ratings before the fan-out. A
    window over each user's at most 19 rows applies the activity threshold.
    """
    per_genre = with_every_genre(clean_ratings, clean_movies).groupBy("user_id", "number").agg(
        F.count(F.lit(1)).alias("freq")
    )
    total = F.max(F.when(F.col("number") == 0, F.col("freq"))).over(Window.partitionBy("user_id"))
    return per_genre.withColumn("total", total).where(
        (F.col("number") > 0) & (F.col("total") >= min_ratings)
    ).select("user_id", genre_label(F.col("number")).alias("genre"), "freq")


def _best_genre(df: DataFrame, group: str, **more: Column) -> DataFrame:
    """Per group, the genre with the highest freq; ties to the smallest label.

    One hash aggregate of a single long: freq * 32 + (31 - label position)
    orders by freq first and, among equal freqs, puts the smaller label
    higher. The winner's label and freq are decoded from the maximum, so the
    aggregate buffer is fixed-width and combines map-side. Rows without a
    genre don't compete. ``more`` names further aggregates of the group.
    """
    labels = _labels()
    rank_key = F.col("freq").cast("long") * 32 + (F.lit(31) - F.array_position(labels, F.col("genre")))
    best = df.groupBy(group).agg(F.max(rank_key).alias("k"), *[c.alias(name) for name, c in more.items()])
    position = (F.lit(31) - F.pmod(F.col("k"), F.lit(32))).cast("int")
    return best.select(
        group, F.element_at(labels, position).alias("genre"), F.expr("k div 32").alias("freq"), *more
    )


def favourite_genre(counts: DataFrame) -> DataFrame:
    """Each user's most frequently rated genre, ties to the smallest label."""
    return _best_genre(counts, "user_id")


def favourites_by_frequency(favourites: DataFrame) -> DataFrame:
    """All favourites numbered by descending freq, then ascending user id."""
    return number_rows(favourites, [F.desc("freq"), F.asc("user_id")], "position")


def tied_favourite_users(counts: DataFrame) -> DataFrame:
    """Users whose highest genre freq is reached by two or more genres."""
    per_user = counts.groupBy("user_id").agg(
        F.max("freq").alias("freq"), F.collect_list(F.struct("freq", "genre")).alias("all")
    )
    genres = F.array_sort(
        F.transform(F.filter("all", lambda g: g["freq"] == F.col("freq")), lambda g: g["genre"])
    )
    tied = per_user.select("user_id", "freq", genres.alias("genres"))
    return tied.withColumn("tie_count", F.size("genres")).where(F.col("tie_count") >= 2)


def user_genre_shares(counts: DataFrame) -> DataFrame:
    """Each user's share of fanned-out ratings per genre; shares sum to 1."""
    total = F.sum("freq").over(Window.partitionBy("user_id"))
    return counts.select("user_id", "genre", "freq", (F.col("freq") / total).alias("share"))


def cohort_genre_counts(
    clean_ratings: DataFrame, clean_movies: DataFrame, cohorts: dict[str, DataFrame]
) -> DataFrame:
    """Rating volume and mean per cohort and genre; ``cohorts`` maps label to users.

    Only the members' ratings are folded and fanned out.
    """
    members = None
    for label, users in cohorts.items():
        part = users.select("user_id", F.lit(label).alias("cohort"))
        members = part if members is None else members.unionByName(part)
    members = broadcast_if_small(members)
    theirs = clean_ratings.join(members, "user_id", "left_semi")
    joined = user_genre_totals(theirs, clean_movies).join(members, "user_id")
    return joined.groupBy("cohort", "genre").agg(
        F.sum("n").alias("rating_count"), (F.sum("s") / F.sum("n")).cast("double").alias("avg_rating")
    )


def occupation_favourite_genre(
    clean_users: DataFrame, clean_ratings: DataFrame, clean_movies: DataFrame
) -> DataFrame:
    """Per occupation (verbatim), the most rated genre and how many users rated any."""
    per_user = user_genre_totals(clean_ratings, clean_movies).join(
        clean_users.select("user_id", "occupation"), "user_id"
    )
    # One pass gives a row per genre and a row per user of each occupation.
    parts = per_user.groupingSets(
        [("occupation", "genre"), ("occupation", "user_id")], "occupation", "genre", "user_id"
    ).agg(F.sum("n").alias("freq"))
    return _best_genre(parts, "occupation", users=F.count("user_id"))


def gender_genre_avg_rating(
    clean_users: DataFrame, clean_ratings: DataFrame, clean_movies: DataFrame
) -> DataFrame:
    """Rating volume, raters and mean per gender (verbatim) and genre."""
    per_user = user_genre_totals(clean_ratings, clean_movies).join(
        clean_users.select("user_id", "gender"), "user_id"
    )
    return per_user.groupBy("gender", "genre").agg(
        F.sum("n").alias("rating_count"),
        F.count(F.lit(1)).alias("raters"),
        (F.sum("s") / F.sum("n")).cast("double").alias("avg_rating"),
    )


def genre_summary(clean_ratings: DataFrame, clean_movies: DataFrame) -> DataFrame:
    """Per genre: fanned-out ratings, distinct raters, distinct movies, mean rating.

    One pass gives a row per user and a row per movie of each genre.
    """
    fanned = clean_ratings.join(genre_numbers(clean_movies), "movie_id").select(
        "user_id", "movie_id", "rating", F.explode("numbers").alias("number")
    )
    parts = fanned.groupingSets(
        [("number", "user_id"), ("number", "movie_id")], "number", "user_id", "movie_id"
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    of_user = F.col("user_id").isNotNull()
    count, total = F.sum(F.when(of_user, F.col("n"))), F.sum(F.when(of_user, F.col("s")))
    return parts.groupBy(genre_label(F.col("number")).alias("genre")).agg(
        count.alias("rating_count"),
        F.count("user_id").alias("raters"),
        F.count("movie_id").alias("movies"),
        (total / count).cast("double").alias("avg_rating"),
    )


def genre_pair_cooccurrence(clean_movies: DataFrame) -> DataFrame:
    """How many movies carry each pair of genres together.

    One global aggregate sums the product of every pair of flags (153 sums
    for 18 genres), so no per-movie pairs are generated or shuffled.
    """
    ordered = sorted(GENRES)
    sums = [
        F.sum(((F.col(a) == 1) & (F.col(b) == 1)).cast("long")).alias(f"{a}__{b}")
        for a, b in combinations(ordered, 2)
    ]
    wide = clean_movies.agg(*sums)
    long = wide.unpivot([], wide.columns, "pair", "movie_count")
    parts = F.split("pair", "__")
    return long.where(F.col("movie_count") > 0).select(
        parts[0].alias("genre_a"), parts[1].alias("genre_b"), "movie_count"
    )


def top_movies_per_genre(
    stats: DataFrame, clean_movies: DataFrame, k: int = 3, min_ratings: int = 20
) -> DataFrame:
    """The ``k`` best-rated movies of each genre among those with ``min_ratings`` ratings."""
    candidates = stats.where(F.col("rating_count") >= min_ratings).join(
        movie_genres(clean_movies).select("movie_id", "genre"), "movie_id"
    )
    return top_k_per_group(
        candidates.select("genre", "movie_id", "title", "avg_rating", "rating_count"),
        ["genre"],
        [F.desc("avg_rating"), F.desc("rating_count"), F.asc("movie_id")],
        k,
    )


# Reference SQL (DuckDB) over the given tables.
_GENRE_STACK = " UNION ALL ".join(
    f"SELECT movie_id, title, '{g}' AS genre, \"{g}\" AS flag FROM clean_movies" for g in GENRES
)
GENRE_CTES = f"""{CLEAN_CTES},
movie_genres AS (SELECT * FROM ({_GENRE_STACK}) WHERE flag = 1),
user_genres AS (SELECT r.user_id, g.genre, r.movie_id, r.rating
                FROM clean_ratings r JOIN movie_genres g ON r.movie_id = g.movie_id),
active AS (SELECT user_id FROM clean_ratings GROUP BY user_id HAVING COUNT(*) >= 50),
genre_counts AS (SELECT user_id, genre, COUNT(*) AS freq FROM user_genres
                 WHERE user_id IN (SELECT user_id FROM active) GROUP BY user_id, genre)"""

MOVIE_GENRES_SQL = f"WITH {GENRE_CTES} SELECT movie_id, title, genre, flag FROM movie_genres"

USER_GENRES_SQL = f"WITH {GENRE_CTES} SELECT user_id, genre FROM user_genres"

ACTIVE_USER_GENRES_SQL = f"""
WITH {GENRE_CTES}
SELECT user_id, genre FROM user_genres WHERE user_id IN (SELECT user_id FROM active)
"""

GENRE_COUNTS_SQL = f"WITH {GENRE_CTES} SELECT user_id, genre, freq FROM genre_counts"

FAVOURITE_GENRE_SQL = f"""
WITH {GENRE_CTES}
SELECT user_id, genre, freq FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY freq DESC, genre) AS rn FROM genre_counts)
WHERE rn = 1
"""

FAVOURITES_BY_FREQUENCY_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY freq DESC, user_id) AS position, user_id, genre, freq
FROM ({FAVOURITE_GENRE_SQL})
"""

TIED_FAVOURITE_USERS_SQL = f"""
WITH {GENRE_CTES},
top AS (SELECT user_id, MAX(freq) AS freq FROM genre_counts GROUP BY user_id)
SELECT t.user_id, t.freq, list_sort(list(c.genre)) AS genres, CAST(COUNT(*) AS INT) AS tie_count
FROM top t JOIN genre_counts c ON t.user_id = c.user_id AND t.freq = c.freq
GROUP BY t.user_id, t.freq HAVING COUNT(*) >= 2
"""

USER_GENRE_SHARES_SQL = f"""
WITH {GENRE_CTES}
SELECT user_id, genre, freq, freq / SUM(freq) OVER (PARTITION BY user_id) AS share FROM genre_counts
"""

COHORT_GENRE_COUNTS_SQL = f"""
WITH {GENRE_CTES},
members AS (SELECT user_id, 'young_users' AS cohort FROM clean_users WHERE age < 20
            UNION ALL
            SELECT user_id, 'scientist_30_40' FROM clean_users
            WHERE occupation = 'scientist' AND age BETWEEN 30 AND 40)
SELECT m.cohort, g.genre, COUNT(*) AS rating_count, AVG(g.rating) AS avg_rating
FROM user_genres g JOIN members m ON g.user_id = m.user_id
GROUP BY m.cohort, g.genre
"""

OCCUPATION_FAVOURITE_GENRE_SQL = f"""
WITH {GENRE_CTES},
joined AS (SELECT u.occupation, g.genre, g.user_id FROM user_genres g JOIN clean_users u ON g.user_id = u.user_id),
per AS (SELECT occupation, genre, COUNT(*) AS freq FROM joined GROUP BY occupation, genre),
best AS (SELECT occupation, genre, freq FROM (
           SELECT *, ROW_NUMBER() OVER (PARTITION BY occupation ORDER BY freq DESC, genre) AS rn FROM per)
         WHERE rn = 1),
users AS (SELECT occupation, COUNT(DISTINCT user_id) AS users FROM joined GROUP BY occupation)
SELECT b.occupation, b.genre, b.freq, u.users FROM best b JOIN users u ON b.occupation = u.occupation
"""

GENDER_GENRE_AVG_RATING_SQL = f"""
WITH {GENRE_CTES}
SELECT u.gender, g.genre, COUNT(*) AS rating_count, COUNT(DISTINCT g.user_id) AS raters,
       AVG(g.rating) AS avg_rating
FROM user_genres g JOIN clean_users u ON g.user_id = u.user_id
GROUP BY u.gender, g.genre
"""

GENRE_SUMMARY_SQL = f"""
WITH {GENRE_CTES}
SELECT genre, COUNT(*) AS rating_count, COUNT(DISTINCT user_id) AS raters,
       COUNT(DISTINCT movie_id) AS movies, AVG(rating) AS avg_rating
FROM user_genres GROUP BY genre
"""

GENRE_PAIR_COOCCURRENCE_SQL = f"""
WITH {GENRE_CTES}
SELECT a.genre AS genre_a, b.genre AS genre_b, COUNT(*) AS movie_count
FROM movie_genres a JOIN movie_genres b ON a.movie_id = b.movie_id AND a.genre < b.genre
GROUP BY a.genre, b.genre
"""

TOP_MOVIES_PER_GENRE_SQL = f"""
WITH {GENRE_CTES},
stats AS (SELECT r.movie_id, m.title, AVG(r.rating) AS avg_rating, COUNT(*) AS rating_count
          FROM clean_ratings r JOIN clean_movies m ON r.movie_id = m.movie_id
          GROUP BY r.movie_id, m.title HAVING COUNT(*) >= 20),
ranked AS (SELECT g.genre, s.*, ROW_NUMBER() OVER (PARTITION BY g.genre
             ORDER BY s.avg_rating DESC, s.rating_count DESC, s.movie_id) AS rnk
           FROM stats s JOIN movie_genres g ON s.movie_id = g.movie_id)
SELECT genre, CAST(rnk AS INT) AS rank, movie_id, title, avg_rating, rating_count
FROM ranked WHERE rnk <= 3
"""

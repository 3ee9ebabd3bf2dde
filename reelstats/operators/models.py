"""Rating models: regularised baseline offsets, held-out evaluation, recommendations
and taste clusters.

The baseline predictor is  r(u, m) = mu + b_u + b_m  with
  b_m = sum over the movie's rows of (r - mu) / (movie_reg + n_m)
  b_u = sum over the user's rows of (r - mu - b_m) / (user_reg + n_u)
Each offset is one grouped aggregate; ratings are folded to one row per
(user, movie) before meeting the movie offsets, and the (checkpointed) movie
offsets are broadcast only when a count proves them small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.joins import broadcast_if_small
from reelstats.functions.partitions import spread
from reelstats.functions.ranking import number_rows, top_k_per_group
from reelstats.functions.workspace import shared_dir, stored
from reelstats.operators.genres import genre_links
from reelstats.operators.merge import latest_per_key

MOVIE_REG = 25.0
USER_REG = 10.0


def global_mean(ratings: DataFrame) -> float:
    row = ratings.agg(F.avg("rating").alias("mu")).first()
    return float(row["mu"]) if row["mu"] is not None else 0.0


def _fold(ratings: DataFrame) -> DataFrame:
    """Ratings folded to (user_id, movie_id, n, s): row count and rating sum."""
    return ratings.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))


def _movie_offsets(folded: DataFrame, movie_reg: float) -> DataFrame:
    """(movie_id, mu, b_m). The global mean is one row, summed up in every task first."""
    per_movie = folded.groupBy("movie_id").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    mean = per_movie.agg((F.sum("s") / F.sum("n")).alias("mu"))
    with_mu = per_movie.withColumn("mu", mean.scalar())
    return with_mu.select(
        "movie_id", "mu",
        ((F.col("s") - F.col("mu") * F.col("n")) / (F.lit(movie_reg) + F.col("n"))).alias("b_m"),
    )


def _user_offsets(folded: DataFrame, b_m: DataFrame, user_reg: float) -> DataFrame:
    """(user_id, b_u): regularised mean residual of each user after the movie offsets."""
    with_movie = folded.join(b_m, "movie_id")
    residual = F.col("s") - F.col("n") * (F.col("mu") + F.col("b_m"))
    return with_movie.groupBy("user_id").agg(
        (F.sum(residual) / (F.lit(user_reg) + F.sum("n"))).alias("b_u")
    )


class BaselineModel:
    """Fitted global mean and offsets; predicts mu + b_u + b_m (0 for unseen ids).

    Fitting reads the ratings once: they are folded to one row per (user,
    movie) and kept (memory, spilling to disk) for the two offset passes. The
    offset tables, one row per movie and per user, are checkpointed into the
    shared folder, which fixes them and cuts their lineage.
    """

    def __init__(self, mu: float, b_m: DataFrame, b_u: DataFrame):
        self.mu, self.b_m, self.b_u = mu, b_m, b_u

    @classmethod
    def fit(
        cls, ratings: DataFrame, movie_reg: float = MOVIE_REG, user_reg: float = USER_REG, one_per_pair: bool = False
    ) -> "BaselineModel":
        """``one_per_pair`` says that no user rated a movie twice, which saves folding the ratings."""
        shared_dir(ratings.sparkSession)
        single = [F.lit(1).cast("long").alias("n"), F.col("rating").cast("double").alias("s")]
        folded = ratings.select("user_id", "movie_id", *single) if one_per_pair else _fold(ratings)
        folded = folded.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            offsets = _movie_offsets(folded, movie_reg).checkpoint(eager=True)
            first = offsets.select("mu").limit(1).first()
            mu = float(first["mu"]) if first is not None else 0.0
            b_u = _user_offsets(folded, broadcast_if_small(offsets), user_reg).checkpoint(eager=True)
        finally:
            folded.unpersist()
        return cls(mu, offsets.select("movie_id", "b_m"), b_u)

    def offsets(self) -> DataFrame:
        """(entity, id, bias): the global mean, then every movie and user offset."""
        spark = self.b_m.sparkSession
        head = spark.createDataFrame([("global", 0, self.mu)], "entity string, id bigint, bias double")
        return head.unionByName(
            self.b_m.select(F.lit("movie").alias("entity"), F.col("movie_id").alias("id"), F.col("b_m").alias("bias"))
        ).unionByName(
            self.b_u.select(F.lit("user").alias("entity"), F.col("user_id").alias("id"), F.col("b_u").alias("bias"))
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        scored = pairs.join(self.b_m, "movie_id", "left").join(self.b_u, "user_id", "left")
        prediction = F.lit(self.mu) + F.coalesce("b_u", F.lit(0.0)) + F.coalesce("b_m", F.lit(0.0))
        return scored.withColumn("prediction", prediction.cast("double")).drop("b_u", "b_m")

    def save(self, path: str) -> None:
        """Store the fitted offsets as Parquet so another job can load them."""
        self.offsets().write.mode("errorifexists").parquet(path)

    @classmethod
    def load(cls, spark, path: str) -> "BaselineModel":
        df = spark.read.parquet(path)
        head = df.where(F.col("entity") == "global").select("bias").limit(1).first()
        mu = float(head["bias"]) if head is not None else 0.0
        b_m = df.where(F.col("entity") == "movie").select(F.col("id").alias("movie_id"), F.col("bias").alias("b_m"))
        b_u = df.where(F.col("entity") == "user").select(F.col("id").alias("user_id"), F.col("bias").alias("b_u"))
        return cls(mu, b_m, b_u)


def baseline_predictor(
    clean_ratings: DataFrame, movie_reg: float = MOVIE_REG, user_reg: float = USER_REG
) -> DataFrame:
    """(entity, id, bias): the global mean, then every movie and user offset."""
    return BaselineModel.fit(clean_ratings, movie_reg, user_reg).offsets()


def rating_pairs(clean_ratings: DataFrame) -> DataFrame:
    """One row per (user, movie): the latest rating, ties to the greater rating."""
    return latest_per_key(clean_ratings)


def holdout_split(pairs: DataFrame, min_pairs: int = 5) -> tuple[DataFrame, DataFrame]:
    """(train, held_out): each user with ``min_pairs`` pairs loses its latest one.

    The latest pair is the greatest timestamp, ties to the greatest movie id,
    found by one grouped max per user (no per-user sort). Pairs meet it by user
    alone, so pairs that lie together by user are not shuffled again.
    """
    latest = pairs.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.max(F.struct("timestamp", "movie_id")).alias("last")
    )
    held_movie = F.when(F.col("pairs") >= min_pairs, F.col("last.movie_id")).alias("held_movie")
    marked = pairs.join(latest.select("user_id", held_movie), "user_id")
    is_held = F.col("movie_id").eqNullSafe(F.col("held_movie"))
    return marked.where(~is_held).select(*pairs.columns), marked.where(is_held).select(*pairs.columns)


def predict_held_out(clean_ratings: DataFrame, model_path: str | None = None) -> DataFrame:
    """Fit on all but each user's latest pair and predict that pair."""
    train, held = holdout_split(rating_pairs(clean_ratings))
    model = BaselineModel.fit(train, one_per_pair=True)
    if model_path is not None:
        model.save(model_path)
        model = BaselineModel.load(clean_ratings.sparkSession, model_path)
    return model.predict(held).select("user_id", "movie_id", "rating", "prediction")


def tune_baseline(
    clean_ratings: DataFrame,
    settings: Sequence[tuple[float, float]],
    model_path: str | None = None,
    min_pairs: int = 5,
) -> DataFrame:
    """(candidate, settings, validation_rmse, chosen, test_rmse) for each pair of movie and user weights.

    The latest pair of each user with ``min_pairs`` is kept for the test, and the latest of the rest for choosing.
    The candidate with the lowest error there is fitted again on both, tested once, and
    saved to ``model_path``.
    """
    latest_first = Window.partitionBy("user_id").orderBy(F.desc("timestamp"), F.desc("movie_id"))
    pairs = rating_pairs(clean_ratings).select(
        "user_id", "movie_id", "rating",
        F.row_number().over(latest_first).alias("place"),
        F.count(F.lit(1)).over(Window.partitionBy("user_id")).alias("pairs"),
    )
    # Pairs are written once: 1 marks those for the test, 2 those for choosing, 0 all others.
    is_held = (F.col("pairs") >= min_pairs) & (F.col("place") <= 2)
    part = F.when(is_held, F.col("place")).otherwise(0).alias("part")
    pairs = stored(pairs.select("user_id", "movie_id", "rating", part), "tuning-pairs")
    test, held, rest, train = (pairs.where(rows) for rows in ("part = 1", "part = 2", "part = 0", "part != 1"))
    errors = [rmse(BaselineModel.fit(rest, *weights, one_per_pair=True).predict(held)) for weights in settings]
    best = errors.index(min(errors))
    model = BaselineModel.fit(train, *settings[best], one_per_pair=True)
    if model_path is not None:
        model.save(model_path)
    final = rmse(model.predict(test))
    rows = [
        (number + 1, f"movie_reg={movie_reg}, user_reg={user_reg}", errors[number], number == best, None)
        for number, (movie_reg, user_reg) in enumerate(settings)
    ]
    rows[best] = (*rows[best][:-1], final)
    schema = "candidate int, settings string, validation_rmse double, chosen boolean, test_rmse double"
    return clean_ratings.sparkSession.createDataFrame(rows, schema)


def movie_mean_predictions(train: DataFrame, held: DataFrame) -> DataFrame:
    """The comparison predictor: each movie's mean training rating (global mean if unseen)."""
    mu = global_mean(train)
    means = train.groupBy("movie_id").agg(F.avg("rating").alias("m"))
    return held.join(means, "movie_id", "left").select(
        "user_id", "movie_id", "rating", F.coalesce("m", F.lit(mu)).alias("prediction")
    )


def rmse(predictions: DataFrame) -> float:
    row = predictions.agg(F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2)).alias("e")).first()
    return float(row["e"]) if row["e"] is not None else 0.0


def recommend_by_taste(
    train: DataFrame,
    users: DataFrame,
    clean_movies: DataFrame,
    k: int = 10,
    prior: float = 100.0,
    bucket: int = 16,
) -> DataFrame:
    """Top ``k`` unrated catalogue movies per user, by how likely the user is to rate them next.

    score(u, m) = share of m in all training pairs * lift(u, m). The lift is
    how many times as often as everyone the user rates the movie's most
    favoured genre, as if ``prior`` average ratings had come before the
    user's own; users with little history thus get nearly plain popularity.

    A movie among the user's top ``k`` is also among the ``k`` most popular unrated ones
    of its most favoured genre, or of the whole catalogue if the user rated none of its
    genres. The first k + (movies the user rated there) of each list hold these, so they
    are the only candidates, each with the lift of its list: each (user, list) row is
    expanded into the rank buckets it needs and joined to the popularity ranks, with
    work linear in users times their pairs.
    """
    ALL = "*"
    links = genre_links(clean_movies)
    catalogue = clean_movies.select("movie_id")
    train = stored(train.select("user_id", "movie_id"), "training-pairs")
    users = stored(users.select("user_id"), "users-to-advise")
    counts = train.join(broadcast_if_small(catalogue), "movie_id").groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("pop")
    )
    popularity = stored(catalogue.join(counts, "movie_id", "left").fillna(0, ["pop"]), "popularity")

    # Every list in one global order; a movie's rank is its distance from the start of its list.
    lists = popularity.join(links, "movie_id").unionByName(popularity.withColumn("genre", F.lit(ALL)))
    placed = number_rows(lists, [F.asc("genre"), F.desc("pop"), F.asc("movie_id")])
    starts = placed.groupBy("genre").agg(F.min("position").alias("start"))
    ranked = placed.join(F.broadcast(starts), "genre").select(
        "genre", F.col("movie_id").alias("listed"), "pop", (F.col("position") - F.col("start")).alias("r")
    ).withColumn("b", F.expr(f"r div {bucket}"))

    by_genre = popularity.join(links, "movie_id").groupBy("genre").agg(F.sum("pop").alias("pop"))
    all_genres = by_genre.agg(F.sum("pop").alias("pop")).scalar()
    genre_share = by_genre.select("genre", (F.col("pop") / all_genres).alias("genre_share"))

    mine = stored(train.join(broadcast_if_small(users), "user_id", "left_semi"), "their-pairs")
    rated = mine.groupBy("user_id").agg(F.count(F.lit(1)).alias("c"))
    tastes = mine.join(links, "movie_id").groupBy("user_id", "genre").agg(F.count(F.lit(1)).alias("c"))
    history = F.sum("c").over(Window.partitionBy("user_id"))
    lifts = tastes.join(F.broadcast(genre_share), "genre").select(
        "user_id", "genre", "c",
        ((F.col("c") / F.col("genre_share") + prior) / (history + prior)).alias("lift"),
        (F.lit(prior) / (history + prior)).alias("least_lift"),
    )
    everything = (
        users.join(rated, "user_id", "left")
        .join(lifts.groupBy("user_id").agg(F.max("least_lift").alias("lift")), "user_id", "left")
        .fillna({"c": 0, "lift": 1.0})
        .withColumn("genre", F.lit(ALL))
    )
    wants = stored(
        lifts.drop("least_lift").unionByName(everything).withColumn("length", F.col("c") + F.lit(k)).drop("c"), "wanted-lists"
    )
    longest, candidates = wants.agg(F.max("length"), F.sum("length")).first()

    # The user's own pairs go along, to take rated movies out without another shuffle.
    needed = wants.withColumn("b", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(length - 1) div {bucket}"))))
    rows = spread(needed.unionByName(mine, allowMissingColumns=True), "user_id", rows=candidates or 0)
    found = rows.join(broadcast_if_small(ranked.where(F.col("r") < F.lit(longest or 0))), ["genre", "b"], "left").where(
        F.col("movie_id").isNotNull() | (F.col("r") < F.col("length"))
    )
    all_pairs = popularity.agg(F.greatest(F.sum("pop"), F.lit(1)).alias("pop")).scalar()
    scored = (
        found.withColumn("own", F.col("movie_id")).withColumn("movie_id", F.coalesce("movie_id", "listed"))
        .groupBy("user_id", "movie_id").agg(F.max("pop").alias("pop"), F.max("lift").alias("lift"), F.count("own").alias("own"))
        .where("own = 0")
        .select("user_id", "movie_id", (F.col("pop") / all_pairs * F.col("lift")).cast("double").alias("score"))
    )
    return top_k_per_group(scored, ["user_id"], [F.desc("score"), F.asc("movie_id")], k)


def genre_share_vectors(counts: DataFrame, genres: list[str]) -> DataFrame:
    """One row per user with one share column per genre (0 where absent)."""
    shares = counts.withColumn("share", F.col("freq") / F.sum("freq").over(Window.partitionBy("user_id")))
    wide = shares.groupBy("user_id").pivot("genre", genres).agg(F.first("share"))
    return wide.fillna(0.0, genres)


def taste_clusters(counts: DataFrame, genres: list[str], k: int = 8, seed: int = 42) -> DataFrame:
    """k-means clusters of users by their genre-share vectors.

    Returns (user_id, cluster, distance) where distance is to the centre of the
    user's cluster. The share vectors are checkpointed once, since k-means
    reads them on every iteration. With fewer different vectors than ``k``,
    some clusters have no users; without users, the result is empty.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    shared_dir(counts.sparkSession)
    wide = genre_share_vectors(counts, genres).checkpoint(eager=True)
    if wide.isEmpty():
        return wide.select("user_id", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    features = VectorAssembler(inputCols=genres, outputCol="features").transform(wide)
    model = KMeans(k=k, seed=seed, solver="row", featuresCol="features", predictionCol="cluster").fit(features)
    centres = model.clusterCenters()
    spark = counts.sparkSession
    centre_rows = [(i, [float(x) for x in c]) for i, c in enumerate(centres)]
    centre_df = F.broadcast(spark.createDataFrame(centre_rows, "cluster int, centre array<double>"))
    assigned = model.transform(features).select("user_id", "cluster", *genres)
    joined = assigned.join(centre_df, "cluster")
    sq = None
    for i, g in enumerate(genres):
        term = (F.col(g) - F.col("centre")[i]) ** 2
        sq = term if sq is None else sq + term
    return joined.select("user_id", F.col("cluster").cast("int").alias("cluster"), F.sqrt(sq).alias("distance"))

"""Graph jobs over the bipartite who-rated-what graph, as iterated DataFrame joins.

Nodes are users and movies (separate id spaces), edges the distinct
(user, movie) pairs of the clean ratings. Each iteration is a join of the
edge list with the current per-node values and a grouped aggregate with a
map-side partial step, so a hot movie or user folds inside each task.
Iterations are cut from their lineage with reliable ``checkpoint()`` into the
session's checkpoint folder, so a lost executor recomputes at most the
iterations since the last checkpoint.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.components import connected_components
from reelstats.functions.joins import DEFAULT_MAX_BROADCAST_ROWS, broadcast_if_small
from reelstats.functions.workspace import shared_dir, stored


def co_rating_components(clean_ratings: DataFrame) -> DataFrame:
    """(node_type, node_id, component): component is the smallest user id in it.

    Users who rated the same movie are connected, so each movie stands for the smallest
    of its raters. A user links these first raters of all movies they rated, and each
    movie or user belongs to the component of a first rater. So the graph that is
    searched has no more nodes than there are movies, however many users rate.
    """
    # Kept by user, in order, so that only the first step shuffles ratings.
    edges = clean_ratings.select("user_id", "movie_id").sortWithinPartitions("user_id")
    edges = edges.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        first = stored(edges.groupBy("movie_id").agg(F.min("user_id").alias("first_user")), "first-raters")
        met = edges.join(broadcast_if_small(first), "movie_id")
        users = stored(met.groupBy("user_id").agg(F.min("first_user").alias("root")), "least-first-raters")
        root = F.min("first_user").over(Window.partitionBy("user_id")).alias("root")
        links = stored(met.select("first_user", root).distinct(), "linked-first-raters")
    finally:
        edges.unpersist()
    found = stored(connected_components(links), "components")
    parts = [
        nodes.join(found, F.col(link) == F.col("node")).select(
            F.lit(kind).alias("node_type"), F.col(f"{kind}_id").alias("node_id"), "component"
        )
        for kind, nodes, link in (("user", users, "root"), ("movie", first, "first_user"))
    ]
    return parts[0].unionByName(parts[1])


def movie_pagerank(
    clean_ratings: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-13,
    max_iterations: int = 500,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """(movie_id, score): PageRank of movie nodes on the undirected rating graph.

    Solves r(v) = b + d * sum over neighbours w of r(w)/deg(w), b = (1 - d)/N,
    whose scores sum to 1. The graph is bipartite, so substituting the user
    equations into the movie equations leaves one system on movies. With
    y(m) = r(m)/deg(m) it is

        deg(m) y(m) - d^2 * sum over m's users of (mean y of the user's movies)
            = b + d b * sum over m's users of 1/deg(u),

    which is symmetric and positive definite. Conjugate gradients, scaled by deg,
    need at most the steps of any iteration with fixed coefficients, and far fewer
    where most users' movies mix well. The edges are kept by user, in order, so a
    step's means need no shuffle; only sums per movie are shuffled. The movies'
    values are broadcast when their count is under the limit, else the join shuffles.
    The loop stops when the L1 norm of the residual falls below ``tolerance``.
    """
    shared_dir(clean_ratings.sparkSession)
    edges = clean_ratings.select("user_id", "movie_id").distinct().sortWithinPartitions("user_id")
    edges = edges.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _solve_pagerank(edges, damping, tolerance, max_iterations, max_broadcast_rows)
    finally:
        edges.unpersist()


def _solve_pagerank(
    edges: DataFrame, damping: float, tolerance: float, max_iterations: int, max_broadcast_rows: int
) -> DataFrame:
    n_users = edges.select("user_id").distinct().count()
    of_user = Window.partitionBy("user_id")
    degrees = edges.withColumn("share", F.lit(1.0) / F.count(F.lit(1)).over(of_user)).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("deg"), F.sum("share").alias("share")
    ).checkpoint(eager=True)
    n_movies, n_edges = degrees.agg(F.count(F.lit(1)), F.sum("deg")).first()
    if not n_movies:
        return degrees.select("movie_id", F.lit(0.0).alias("score"))
    b = (1.0 - damping) / (n_users + n_movies)
    d2 = damping * damping

    # Equal y everywhere, at the level that makes the residuals cancel out.
    start = b * (n_movies + damping * n_users) / ((1.0 - d2) * n_edges)
    state = degrees.select(
        "movie_id", "deg", F.lit(start).alias("y"), F.lit(0.0).alias("p"),
        (F.lit(b) + F.lit(damping * b) * F.col("share") - F.lit((1.0 - d2) * start) * F.col("deg")).alias("res"),
    )
    norms = F.sum(F.abs("res")), F.sum(F.col("res") * F.col("res") / F.col("deg"))
    error, size = state.agg(*norms).first()
    beta, step = 0.0, 0
    while error >= tolerance:
        if step == max_iterations:
            raise RuntimeError(f"PageRank did not converge within {max_iterations} iterations")
        step += 1
        state = state.withColumn("p", F.col("res") / F.col("deg") + F.lit(beta) * F.col("p"))
        values = state.select("movie_id", "p")
        if n_movies <= max_broadcast_rows:
            values = F.broadcast(values)
        means = edges.join(values, "movie_id").select("movie_id", F.avg("p").over(of_user).alias("mean"))
        sums = means.groupBy("movie_id").agg(F.sum("mean").alias("sum"))
        state = state.join(sums, "movie_id").select(
            *state.columns, (F.col("deg") * F.col("p") - F.lit(d2) * F.col("sum")).alias("q")
        ).checkpoint(eager=True)
        alpha = size / state.agg(F.sum(F.col("p") * F.col("q"))).first()[0]
        state = state.select(
            "movie_id", "deg", (F.col("y") + F.lit(alpha) * F.col("p")).alias("y"), "p",
            (F.col("res") - F.lit(alpha) * F.col("q")).alias("res"),
        )
        before = size
        error, size = state.agg(*norms).first()
        beta = size / before
    return state.select("movie_id", (F.col("deg") * F.col("y")).alias("score"))

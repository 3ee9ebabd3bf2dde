"""Lazy access to the given tables of one data folder and their cleaned forms."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reelstats.operators import cleaning
from reelstats.sources.given import read_table


class RatingsData:
    """The tables of one data folder, raw and cleaned, built lazily.

    Every attribute is a lazy DataFrame. Only the clean ratings count their rows first.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def users(self) -> DataFrame:
        return self.raw("users")

    @cached_property
    def movies(self) -> DataFrame:
        return self.raw("movies")

    @cached_property
    def ratings(self) -> DataFrame:
        return self.raw("ratings")

    @cached_property
    def rating_updates(self) -> DataFrame:
        return self.raw("rating_updates")

    @cached_property
    def clean_users(self) -> DataFrame:
        return cleaning.clean_users(self.users)

    @cached_property
    def clean_movies(self) -> DataFrame:
        return cleaning.clean_movies(self.movies)

    @cached_property
    def clean_ratings(self) -> DataFrame:
        return cleaning.clean_ratings(self.ratings)

    @cached_property
    def complete_ratings(self) -> DataFrame:
        return cleaning.complete_ratings(self.ratings)

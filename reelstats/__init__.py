"""Batch and streaming analytics over movie ratings, built on Spark DataFrames.

Subpackages:

* ``sources``   - reading the given tables, parsing raw text lines, CSV export,
                  and a keyed table store with atomic replace and upsert.
* ``operators`` - DataFrame-to-DataFrame building blocks: cleaning, movie and
                  user statistics, genre analysis, merges, quality checks,
                  approximate statistics, graph and model jobs.
* ``functions`` - column expressions and small helpers shared by operators.
* ``plans``     - whole jobs over several tables: ingest, result building,
                  the end-to-end ratings job, validation and SQL over views.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"

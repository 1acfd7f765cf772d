"""absentia: player-availability analytics on Spark.

The package turns raw injury spells, appearance rows and player profiles into
one feature row per player and season, labels each row with the days the
player misses in the following season, profiles the result, fits and compares
models, and scores tables or request streams with predicted days missed and a
risk level.

Layout:

* ``functions``  - column expressions (season keys, text rules, dates, risk).
* ``sources``    - readers and writers (raw tables, CSV, JSON requests).
* ``operators``  - DataFrame -> DataFrame building blocks (cleaning, panel,
  statistics, ranking, metrics, models).
* ``plans``      - the named jobs, each taking ``(spark, data_dir)``.
* ``streaming``  - the incremental request-scoring job.
"""

__version__ = "0.1.0"

"""reelrank: rating analytics and collaborative filtering on Spark DataFrames.

The package loads a rating history, a movie catalog, tags, external links,
uploaded rating files and removal requests; cleans and reports on them; tunes,
trains, evaluates and saves matrix-factorization models with ``pyspark.ml``;
and ranks unrated movies for users from a saved model.

Layout:

* ``sources``   -- fixed-schema readers for the tables and CSV files, sinks,
  and the factor-model store.
* ``functions`` -- column expressions (strict number parsing, genre splitting,
  exact half-up rounding, dot products, the seeded pair split).
* ``operators`` -- DataFrame-to-DataFrame building blocks.
* ``plans``     -- named jobs over a folder of tables: each reads its inputs
  and returns (or writes) one result.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"

"""Runs that start from folders of CSV files instead of stored tables.

A CSV folder holds ``movies.csv`` and ``ratings.csv``, each a file or a folder
of files with one header line.  Uploaded rating files lie in a folder of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.plans.modeling import SEARCH_RANKS, run_recommendation
from reelrank.session import work_path
from reelrank.sources.delimited import read_movies_csv, read_ratings_csv, read_upload_lines
from reelrank.sources.tables import table_path


def import_ratings(spark: SparkSession, csv_dir: str, data_dir: str) -> None:
    """Write the ratings table of a data folder from ``ratings.csv``; a line that does not parse fails the job."""
    read_ratings_csv(spark, f"{csv_dir}/ratings.csv").write.parquet(table_path(data_dir, "ratings"))


def import_csv_folder(spark: SparkSession, csv_dir: str, data_dir: str, upload_lines: DataFrame) -> None:
    """Write the tables that a recommendation run needs: ratings, movies and uploaded lines."""
    import_ratings(spark, csv_dir, data_dir)
    # Sorted partitions number the lines in file order, without one task seeing them all.
    lines = read_movies_csv(spark, f"{csv_dir}/movies.csv", multi_line=True).orderBy("pos")
    lines.withColumn("pos", F.monotonically_increasing_id()).write.parquet(table_path(data_dir, "movies"))
    upload_lines.write.parquet(table_path(data_dir, "rating_files"))


def recommend_from_csv(spark: SparkSession, csv_dir: str, tuning_csv_dir: str, uploads: str | DataFrame,
                       model_dir: str, out_csv: str | None = None, k: int = 10, min_score: float = 3.5,
                       ranks=SEARCH_RANKS) -> dict:
    """Tune on a small CSV folder, train on a large one, and recommend from the saved model.

    ``tuning_csv_dir`` needs ratings only.  ``uploads`` is a folder of uploaded
    rating files, or their lines as a ``rating_files`` table.  The model and
    its holdout error are saved under ``model_dir``, and recommendations are
    made from the model loaded from there.  Returns what ``run_recommendation`` does.
    """
    data_dir, tuning_dir = work_path(spark, "csv-tables"), work_path(spark, "csv-tuning")
    lines = read_upload_lines(spark, uploads) if isinstance(uploads, str) else uploads
    import_csv_folder(spark, csv_dir, data_dir, lines)
    import_ratings(spark, tuning_csv_dir, tuning_dir)
    return run_recommendation(spark, data_dir, model_dir, out_csv, k, min_score, ranks, tuning_dir=tuning_dir)

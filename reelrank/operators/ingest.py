"""Uploaded rating files: parse every line, accept or reject whole files.

An uploaded file is a table of lines (``file_name, line_no, line,
uploaded_at``).  Line 1 is the header and is ignored, as are lines that are
empty once one trailing carriage return is dropped.  A data line is valid when,
split on every comma (quotes are plain characters), it has at least four
fields: user, item and time whole numbers, the rating a decimal number or
``NaN``, spaces around a field allowed; extra fields are ignored.  A file with
any invalid data line is rejected whole, as a loader that fails on a bad row
would.

Deciding a file needs all its lines, but no file is ever gathered into one
task: validity is a per-file aggregate (combined map-side), and the accepted
rows are a join of lines with that small per-file table.  A hot file holding a
third of all lines therefore costs one skewed join partition, which adaptive
execution splits, instead of one giant group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.parsing import parse_decimal, parse_whole_number, strip_one_trailing_cr

UPLOAD_COLUMNS = ("file_name", "line_no", "user_id", "item_id", "rating", "ts")


def parse_upload_lines(rating_files: DataFrame) -> DataFrame:
    """Every data line with its parsed fields and an ``is_valid`` flag.

    Columns: file_name, line_no, uploaded_at, user_id, item_id, rating, ts,
    is_valid.  Header lines and empty lines are left out.
    """
    line = strip_one_trailing_cr("line")
    fields = F.split(line, ",", -1)
    data = (rating_files
            .where(F.col("line_no") != 1)
            .select("file_name", "line_no", "uploaded_at", line.alias("text"),
                    fields.alias("f"))
            .where(F.col("text") != ""))
    parsed = data.select(
        "file_name", "line_no", "uploaded_at",
        F.when(F.size("f") >= 4, parse_whole_number(F.col("f")[0])).alias("user_id"),
        F.when(F.size("f") >= 4, parse_whole_number(F.col("f")[1])).alias("item_id"),
        F.when(F.size("f") >= 4, parse_decimal(F.col("f")[2], allow_nan=True)).alias("rating"),
        F.when(F.size("f") >= 4, parse_whole_number(F.col("f")[3])).alias("ts"),
    )
    valid = (F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
             & F.col("rating").isNotNull() & F.col("ts").isNotNull())
    return parsed.withColumn("is_valid", valid)


def file_status(parsed_lines: DataFrame) -> DataFrame:
    """One row per file with data lines: acceptance and the first bad line.

    Columns: file_name, n_lines, n_invalid, first_invalid_line (null when
    accepted), accepted, uploaded_at.
    """
    return (parsed_lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(~F.col("is_valid")).alias("n_invalid"),
        F.min(F.when(~F.col("is_valid"), F.col("line_no"))).alias("first_invalid_line"),
        F.min("uploaded_at").alias("uploaded_at"),
    ).withColumn("accepted", F.col("n_invalid") == 0))


def accepted_uploads(rating_files: DataFrame, with_upload_time: bool = False) -> DataFrame:
    """Typed rows of every accepted file: file_name, line_no, user_id, item_id, rating, ts.

    NaN ratings are kept and there is no range check; unknown users and items
    are kept.  A re-uploaded file keeps its own rows.
    """
    parsed = parse_upload_lines(rating_files)
    rejected = file_status(parsed).where(~F.col("accepted")).select("file_name")
    cols = list(UPLOAD_COLUMNS) + (["uploaded_at"] if with_upload_time else [])
    return parsed.join(rejected, "file_name", "left_anti").select(*cols)


def rejected_files(rating_files: DataFrame) -> DataFrame:
    """Rejected files with the first invalid line number and counts."""
    status = file_status(parse_upload_lines(rating_files))
    return (status.where(~F.col("accepted"))
            .select("file_name", "first_invalid_line", "n_invalid", "n_lines", "uploaded_at"))


def upload_ratings(accepted: DataFrame) -> DataFrame:
    """Accepted upload rows in the rating schema."""
    return accepted.select("user_id", "item_id", "rating", "ts")

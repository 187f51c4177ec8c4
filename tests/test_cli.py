"""The command line: list jobs, run one, and the resumable whole run."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from reelrank.__main__ import main, named_jobs
from reelrank.plans import modeling


def test_named_jobs_cover_streaming_and_batch():
    jobs = named_jobs()
    assert "item_report" in jobs and "streaming_item_stats" in jobs
    assert "run_recommendation" not in jobs and "model_from_tables" not in jobs


def test_run_writes_a_table(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="reelrank-cli-"), "report")
    assert main(["run", "rating_value_distribution", "--data", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_a_trained_model_serves_scoring_jobs(spark, small_dir):
    base = tempfile.mkdtemp(prefix="reelrank-cli-")
    modeling.train_and_save_model(spark, small_dir, f"{base}/model", rank=4)
    for job in ("recommend_with_saved_model", "holdout_rmse_saved_model"):
        assert main(["run", job, "--data", small_dir, "--model", f"{base}/model", "--out", f"{base}/{job}"]) == 0
        assert spark.read.parquet(f"{base}/{job}").count() > 0
    with pytest.raises(SystemExit):
        main(["run", "item_report", "--data", small_dir, "--model", f"{base}/model", "--out", f"{base}/report"])


def test_recommend_from_csv_files(spark):
    base = tempfile.mkdtemp(prefix="reelrank-csv-")
    os.makedirs(f"{base}/uploads")
    title = 'The "Odd", One\nin two lines '
    with open(f"{base}/movies.csv", "w") as f:
        f.write("movieId,title,genres\n5,old,Drama\n")
        f.writelines('{},"{}",Drama\n'.format(i, title.replace('"', '""')) for i in range(1, 9))
    with open(f"{base}/ratings.csv", "w") as f:
        f.write("userId,movieId,rating,timestamp\n")
        f.writelines(f"{u},{i},5.0,1400000000\n" for u in range(1, 31) for i in range(1, 9) if (u + i) % 4)
    with open(f"{base}/uploads/new.csv", "w") as f:
        f.write("userId,movieId,rating,timestamp\n" + "".join(f"99,{i},5.0,1500000000\n" for i in range(1, 6)))
    assert main(["recommend-csv", "--csv", base, "--tuning-csv", base, "--uploads", f"{base}/uploads",
                 "--work", f"{base}/work", "--out", f"{base}/out"]) == 0
    rows = (spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(f"{base}/out")).collect()
    assert rows and {r.user_id for r in rows} == {"99"} and {r.title for r in rows} == {title}
    assert {int(r.item_id) for r in rows} <= {6, 7, 8}


def test_recommend_resumes_from_work_folder(spark, small_dir):
    base = tempfile.mkdtemp(prefix="reelrank-cli-")
    work, first, second = (os.path.join(base, n) for n in ("work", "first", "second"))
    assert main(["recommend", "--data", small_dir, "--work", work, "--out", first]) == 0
    stamp = os.path.getmtime(glob.glob(os.path.join(work, "*", "model", "item_factors", "*.parquet"))[0])
    assert main(["recommend", "--data", small_dir, "--work", work, "--out", second]) == 0
    # The second run reused the saved model instead of fitting again.
    assert os.path.getmtime(glob.glob(os.path.join(work, "*", "model", "item_factors", "*.parquet"))[0]) == stamp
    a = spark.read.option("header", True).csv(first).collect()
    b = spark.read.option("header", True).csv(second).collect()
    assert a and sorted(map(tuple, a)) == sorted(map(tuple, b))

"""Edge cases of the operators on small hand-built inputs."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reelrank.functions.rounding import exact_sum, mean_half_up
from reelrank.operators import catalog as cat
from reelrank.operators import catalog_scoring as cs
from reelrank.operators import history as hist
from reelrank.operators import ingest
from reelrank.operators.ranking import top_items
from reelrank.operators.stats import item_rating_stats
from reelrank.operators.training import best_rank_row
from reelrank.sources import delimited

RATINGS_CSV = """userId,movieId,rating,timestamp
1,10,4.0,100
1,20,3.5,101
1,30,3.0,102
2,10,4.5,103
2,20,5.0,104
2,20,4.0,105
3,30,0.5,106
"""

MOVIES_CSV = '''movieId,title,genres
10,Paper Kites (1995),Comedy|Drama
20,"Harbor, The (1994)",Crime
30,Untitled (2001),(no genres listed)
40,"Say ""Hi"" (2003)",Comedy
10,Paper Kites (1996),Comedy
'''

TAGS_CSV = '''userId,movieId,tag,timestamp
7,10,witty,300
8,10,"slow, long, good",200
9,10,witty,100
x,20,bad id,400
7,20,noir,500
'''

LINKS_CSV = """movieId,imdbId,tmdbId
10,0012345,900
20,0054321,
30,,901
10,0099999,902
"""


def write_text(text: str, name: str) -> str:
    folder = tempfile.mkdtemp(prefix="reelrank-csv-")
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_ratings_csv_and_cut(spark):
    df = delimited.read_ratings_csv(spark, write_text(RATINGS_CSV, "ratings.csv"))
    assert df.count() == 7
    liked = hist.liked_ratings(df)
    assert sorted((r.user_id, r.item_id, r.rating) for r in liked.collect()) == [
        (1, 10, 4.0), (1, 20, 3.5), (2, 10, 4.5), (2, 20, 4.0), (2, 20, 5.0)]
    stats = {r.item_id: (r.avg_rating, r.n_ratings) for r in item_rating_stats(liked).collect()}
    assert stats == {10: (4.3, 2), 20: (4.2, 3)}


@pytest.mark.parametrize("line", ["1,10,x,100", "1,10,,100"])
def test_bad_rating_row_fails_the_job(spark, line):
    df = delimited.read_ratings_csv(spark, write_text(f"userId,movieId,rating,timestamp\n{line}\n", "r.csv"))
    with pytest.raises(Exception):
        df.collect()


def test_extra_field_loads_and_nan_is_cut(spark):
    text = "userId,movieId,rating,timestamp\n1,10,4.0,100,extra\n1,11,NaN,100\n"
    df = delimited.read_ratings_csv(spark, write_text(text, "r.csv"))
    rows = df.collect()
    assert len(rows) == 2 and math.isnan([r for r in rows if r.item_id == 11][0].rating)
    assert [r.item_id for r in hist.liked_ratings(df).collect()] == [10]


@pytest.mark.parametrize("dialect", ["csv", "raw"])
def test_movies_csv_last_line_wins(spark, dialect):
    raw = delimited.read_movies_csv(spark, write_text(MOVIES_CSV, "movies.csv"), dialect)
    got = {r.item_id: (r.title, list(r.genres)) for r in cat.load_catalog(raw).collect()}
    assert got[10] == ("Paper Kites (1996)", ["Comedy"])
    assert got[30] == ("Untitled (2001)", ["(no genres listed)"])
    if dialect == "csv":
        assert got[20] == ("Harbor, The (1994)", ["Crime"])
        assert got[40] == ('Say "Hi" (2003)', ["Comedy"])
    else:
        assert got[20] == ('"Harbor', [' The (1994)"'])
        assert got[40] == ('"Say ""Hi"" (2003)"', ["Comedy"])


@pytest.mark.parametrize("dialect", ["csv", "raw"])
def test_tags_csv_file_order(spark, dialect):
    raw = delimited.read_tags_csv(spark, write_text(TAGS_CSV, "tags.csv"), dialect)
    got = {r.item_id: (r.first_user_id, list(r.tags), r.first_ts) for r in cat.item_tags(raw).collect()}
    middle = "slow, long, good" if dialect == "csv" else '"slow, long, good"'
    assert got[10] == (7, ["witty", middle, "witty"], 300.0)
    assert got[20] == (7, ["noir"], 500.0)


def test_links_csv_last_valid_line(spark):
    raw = delimited.read_links_csv(spark, write_text(LINKS_CSV, "links.csv"))
    got = {r.item_id: (r.imdb_id, r.tmdb_id) for r in cat.item_links(raw).collect()}
    assert got == {10: (99999, 902), 20: (54321, None)}


def test_file_order_survives_many_splits(spark):
    lines = "\n".join(f"{i % 50},title {i},G" for i in range(20000))
    path = write_text("movieId,title,genres\n" + lines + "\n", "big.csv")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        raw = delimited.read_movies_csv(spark, path)
        assert raw.rdd.getNumPartitions() > 5
        got = {r.item_id: r.title for r in cat.load_catalog(raw).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {k: f"title {19950 + k}" for k in range(50)}


def test_genres_split(spark):
    df = spark.createDataFrame([(1, "A|B"), (2, "A|"), (3, ""), (4, "||"), (5, "a||b|"), (6, "(no genres listed)")],
                               "id INT, g STRING")
    from reelrank.functions.genres import split_genres
    got = {r.id: list(r.s) for r in df.select("id", split_genres("g").alias("s")).collect()}
    assert got == {1: ["A", "B"], 2: ["A"], 3: [""], 4: [""], 5: ["a", "", "b"],
                   6: ["(no genres listed)"]}


def test_half_up_rounding_is_exact(spark):
    # Sums and counts whose exact mean sits on or just beside a half.
    cases = [([4.0, 4.5], 4.3), ([4.0, 4.5, 4.5, 4.5], 4.4), ([3.5, 4.0, 5.0, 5.0], 4.4),
             ([4.5] * 3 + [4.0] * 1, 4.4), ([4.0] * 7 + [4.5] * 3, 4.2)]
    rows = [(i, r) for i, (vals, _) in enumerate(cases) for r in vals]
    df = spark.createDataFrame(rows, "k INT, rating DOUBLE")
    out = (df.groupBy("k").agg(exact_sum("rating").alias("t"), F.count(F.lit(1)).alias("n"))
           .select("k", mean_half_up("t", "n").alias("m")))
    got = {r.k: r.m for r in out.collect()}
    assert got == {i: want for i, (_, want) in enumerate(cases)}


def test_half_up_rounding_all_small_groups(spark):
    # Every half-star multiset summary (sum, count) for counts up to 40.
    rows = [(n, s) for n in range(1, 41) for s in range(n, 10 * n + 1)]
    df = spark.createDataFrame(rows, "n BIGINT, half_stars BIGINT").withColumn(
        "t", (F.col("half_stars") / 2).cast("decimal(38,6)"))
    got = df.select("n", "half_stars", mean_half_up("t", "n").alias("m")).collect()
    for r in got:
        want = math.floor((10 * r.half_stars + r.n) / (2 * r.n)) / 10
        assert r.m == want, (r.n, r.half_stars, r.m, want)


def test_remove_ratings_drops_every_copy(spark):
    history = spark.createDataFrame([(1, 1, 1.0, 1), (1, 1, 1.0, 2), (2, 2, 2.0, 3), (2, 2, 2.0, 4),
                                     (3, 3, float("nan"), 5)], "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT")
    removals = spark.createDataFrame([(2, 2, 2.0), (2, 2, 2.0), (3, 3, float("nan")), (9, 9, 1.0)],
                                     "user_id BIGINT, item_id BIGINT, rating DOUBLE")
    kept = hist.remove_ratings(history, removals).collect()
    assert sorted(r.ts for r in kept) == [1, 2]


def test_interactions_fail_on_overflow(spark):
    ok = spark.createDataFrame([(2 ** 31 - 1, 1, 4.0, 0)], "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT")
    assert hist.to_interactions(ok).first().user_id == 2 ** 31 - 1
    bad = spark.createDataFrame([(2 ** 31, 1, 4.0, 0)], "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT")
    with pytest.raises(Exception):
        hist.to_interactions(bad).collect()


def test_latest_per_pair_and_merge(spark):
    rows = [(1, 1, 3.0, 10), (1, 1, 4.0, 10), (1, 1, 5.0, 5), (1, 1, float("nan"), 99), (2, 2, float("nan"), 1)]
    df = spark.createDataFrame(rows, "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT")
    got = [tuple(r) for r in hist.latest_per_pair(df).collect()]
    assert got == [(1, 1, 4.0, 10, 3)]
    update = spark.createDataFrame([(1, 1, 1.0, 9), (3, 3, 2.0, 1)], "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT")
    current = hist.latest_per_pair(df, with_counts=False)
    once = hist.merge_latest(current, update)
    twice = hist.merge_latest(once, update)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())) == [
        (1, 1, 4.0, 10), (3, 3, 2.0, 1)]


def test_upload_validation_rejects_whole_file(spark):
    # Made-up uploaded files for the test.
    lines = [("a.csv", 1, "userId,movieId,rating,timestamp\r"), ("a.csv", 2, "5,10, 4.5,100\r"),
             ("a.csv", 3, "5,11,3,101,web"), ("a.csv", 4, ""),
             ("b.csv", 1, "userId,movieId,rating,timestamp"), ("b.csv", 2, "6,10,4.0,100"),
             ("b.csv", 3, '6,11,"3.5",101'),
             ("c.csv", 1, "userId,movieId,rating,timestamp"), ("c.csv", 2, "7,10,NaN,100"),
             ("d.csv", 1, "userId,movieId,rating,timestamp"), ("d.csv", 2, "x,10,4.0,100"),
             ("e.csv", 1, "userId,movieId,rating,timestamp"), ("e.csv", 2, "8,10,4.0")]
    df = spark.createDataFrame([(f, n, l) for f, n, l in lines], "file_name STRING, line_no INT, line STRING") \
        .withColumn("uploaded_at", F.current_timestamp())
    acc = ingest.accepted_uploads(df).collect()
    assert sorted((r.file_name, r.line_no, r.rating) for r in acc if not math.isnan(r.rating)) == [
        ("a.csv", 2, 4.5), ("a.csv", 3, 3.0)]
    assert sorted(r.file_name for r in acc) == ["a.csv", "a.csv", "c.csv"]
    rej = {r.file_name: r.first_invalid_line for r in ingest.rejected_files(df).collect()}
    assert rej == {"b.csv": 3, "d.csv": 2, "e.csv": 2}


# Hand-computable rank-2 model: user 0 is [1, 2] and has rated item 10.
ITEM_FACTORS = [(10, [1.0, 2.0]), (20, [1.5, 1.0]), (30, [2.0, 1.0]), (40, [2.0, 2.0]), (60, [0.0, 2.0])]


@pytest.fixture()
def fixed_model(spark):
    users = spark.createDataFrame([(0, [1.0, 2.0])], "user_id BIGINT, features ARRAY<FLOAT>")
    items = spark.createDataFrame(ITEM_FACTORS, "item_id BIGINT, features ARRAY<FLOAT>")
    return users, items


def test_blocked_catalog_matches_single_block(spark, fixed_model):
    users, items = fixed_model
    catalog = spark.createDataFrame([(i,) for i in (10, 20, 30, 40, 50, 60)], "item_id BIGINT")
    cohort = users.withColumn("rated", F.array(F.lit(10).cast("bigint")))
    cf = catalog.join(items, "item_id", "left")
    for mode in ("top", "counts", "scores", "pairs"):
        one = cs.score_against_catalog(cohort, cf, mode).collect()
        many = cs.score_against_catalog(cohort, cf, mode, max_block_items=2).collect()
        assert sorted(map(tuple, one)) == sorted(map(tuple, many)), mode


def test_best_rank_takes_true_minimum():
    rows = [(1, 8, 0.9), (2, 6, 0.8), (3, 4, 0.8), (4, 10, 0.95)]
    assert best_rank_row(rows)[1] == 6
    high = [(1, 8, 1.2), (2, 6, 1.0), (3, 4, 1.1), (4, 10, 1.3)]
    assert best_rank_row(high)[1] == 6
    with pytest.raises(ValueError):
        best_rank_row(high, max_rmse=1.0)
    assert best_rank_row([(1, 8, float("nan")), (2, 6, 0.5)])[1] == 6


def test_missing_field_fails_the_job(spark):
    from reelrank.plans import history
    folder = tempfile.mkdtemp(prefix="reelrank-null-")
    rows = [(1, 10, 4.0, 100), (2, 11, None, 101)]
    spark.createDataFrame(rows, "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT") \
        .write.parquet(os.path.join(folder, "ratings.parquet"))
    with pytest.raises(ValueError, match="rating"):
        history.liked_ratings(spark, folder)


def test_candidate_steps(spark, fixed_model):
    from reelrank.operators import candidates as cand
    users, items = fixed_model
    catalog = spark.createDataFrame([(i, f"t{i}") for i in (10, 20, 30, 40, 50, 60)], "item_id BIGINT, title STRING")
    history = spark.createDataFrame([(0, 10, 4.0), (0, 10, 2.0), (7, 20, 5.0)], "user_id BIGINT, item_id BIGINT, rating DOUBLE")
    rated = cand.rated_items(history, users)
    assert [tuple(r) for r in rated.collect()] == [(0, 10)]
    pairs = cand.candidate_pairs(users, catalog, rated)
    assert sorted(r.item_id for r in pairs.collect()) == [20, 30, 40, 50, 60]
    every = spark.createDataFrame([(0, i) for i in (10, 20, 30)], "user_id BIGINT, item_id BIGINT")
    assert sorted(r.item_id for r in cand.unrated_items(every, rated).collect()) == [20, 30]
    recs = cand.attach_titles(cand.recommend(users, items, pairs), catalog)
    assert sorted((r.item_id, r.title, r.prediction) for r in recs.collect()) == [
        (30, "t30", 4.0), (40, "t40", 6.0), (60, "t60", 4.0)]
    assert [tuple(r) for r in cand.holdout_pairs(history).orderBy("user_id").collect()] == [(0, 10), (7, 20)]


def test_random_split_option(spark):
    from reelrank.operators.training import split_holdout
    df = spark.range(2000).select(F.col("id").alias("user_id"), (F.col("id") % 7).alias("item_id"))
    share = split_holdout(df, method="random").where("is_train").count() / 2000
    assert 0.55 < share < 0.65


def test_item_sum_count_avg(spark):
    from reelrank.operators import stats
    df = delimited.read_ratings_csv(spark, write_text(RATINGS_CSV, "ratings.csv"))
    liked = hist.liked_ratings(df)
    assert {r.item_id: r.total for r in stats.item_rating_sum(liked).collect()} == {10: 8.5, 20: 12.5}
    assert {r.item_id: r.n for r in stats.item_rating_count(liked).collect()} == {10: 2, 20: 3}
    assert {r.item_id: r.avg_rating for r in stats.item_rating_avg(liked).collect()} == {10: 4.3, 20: 4.2}
    lists = {r.item_id: [tuple(x) for x in r.ratings] for r in stats.ratings_by_item(liked).collect()}
    assert lists[20] == [(1, 3.5, 101), (2, 4.0, 105), (2, 5.0, 104)]


def test_best_rank_dataframe(spark):
    from reelrank.operators.training import best_rank
    sweep = spark.createDataFrame([(1, 8, 0.9), (2, 6, 0.8), (3, 4, 0.8), (4, 10, float("nan"))],
                                  "position INT, rank INT, rmse DOUBLE")
    assert tuple(best_rank(sweep).first()) == (6, 0.8)
    assert best_rank(sweep, max_rmse=0.5).first() is None


def test_user_ratings_literal(spark):
    df = hist.user_ratings(spark, 0, [(260, 4), (3, 3)])
    assert [tuple(r) for r in df.collect()] == [(0, 260, 4.0), (0, 3, 3.0)]

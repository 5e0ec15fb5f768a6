"""Incremental tables: feeding the input in several stages, out of time order, with a restart from the
checkpoint in between, must give exactly the batch answer (nothing lost, nothing counted twice)."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from courtside.plans import news as news_jobs
from courtside.sources.tables import read_table
from courtside.streaming import daily_sentiment, games_table, versioned
from tests import oracle


def _parts(df, order_col, n, where):
    """Write ``df`` as ``n`` Parquet files split by ``order_col`` and return them in that order."""
    df.repartitionByRange(n, order_col).write.parquet(where)
    files = sorted(glob.glob(os.path.join(where, "part-*.parquet")))
    assert len(files) >= 2
    return files


def _feed(files, into):
    os.makedirs(into, exist_ok=True)
    for f in files:
        shutil.copy(f, into)


def _same(a, b):
    ra = sorted(oracle.rows_of_spark(a), key=oracle._key)
    rb = sorted(oracle.rows_of_spark(b), key=oracle._key)
    assert len(ra) == len(rb)
    bad = [(x, y) for x, y in zip(ra, rb) if not oracle.close(x, y, 1e-9)]
    assert not bad, bad[:3]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_games_table_restart_equals_batch(spark, folder):
    work = tempfile.mkdtemp(prefix="games-stream-")
    files = read_table(spark, folder, "scoreboard_files")
    parts = _parts(files, "fetched_at", 4, f"{work}/parts")
    src, table, ckpt = f"{work}/src", f"{work}/table", f"{work}/ckpt"
    # Later fetches first, then a restart that picks up the earlier ones.
    half = len(parts) // 2
    _feed(parts[half:], src)
    games_table.run(spark, src, table, ckpt, max_files_per_trigger=1, schema=files.schema)
    _feed(parts[:half], src)
    got = games_table.run(spark, src, table, ckpt, max_files_per_trigger=1, schema=files.schema)
    # A third run with nothing new must change nothing.
    again = games_table.run(spark, src, table, ckpt, schema=files.schema)
    want = games_table.reduce_fetches(files).select(*games_table.TABLE_COLUMNS)
    _same(got, want)
    _same(again, want)


def test_daily_sentiment_restart_equals_batch(spark, folder):
    work = tempfile.mkdtemp(prefix="news-stream-")
    arts = read_table(spark, folder, "news_articles")
    parts = _parts(arts.withColumn("_o", F.xxhash64("snapshot_file", "position")), "_o", 3, f"{work}/raw")
    # The helper column only spreads rows over files; the stream reads the table's own columns.
    src, table, ckpt = f"{work}/src", f"{work}/table", f"{work}/ckpt"
    sets, lex = news_jobs.league_sets(spark, folder), news_jobs.lexicon(spark, folder)
    _feed(parts[:1], src)
    daily_sentiment.run(spark, src, sets, lex, table, ckpt, max_files_per_trigger=1, schema=arts.schema)
    _feed(parts[1:], src)
    got = daily_sentiment.run(spark, src, sets, lex, table, ckpt, max_files_per_trigger=1, schema=arts.schema)
    cols = ["league", "team_abbr", "date", "avg_sentiment", "news_count", "sentiment_std"]
    _same(got.select(*cols), news_jobs.daily_team_sentiment(spark, folder).select(*cols))


def test_replayed_batch_rewrites_the_same_version(spark):
    root = tempfile.mkdtemp(prefix="versions-")
    a = spark.createDataFrame([("x", 1)], "k string, n int")
    b = spark.createDataFrame([("y", 2)], "k string, n int")
    versioned.write_version(a, root, 0)
    versioned.write_version(a.unionByName(b), root, 1)
    versioned.write_version(a.unionByName(b), root, 1)
    assert versioned.versions(spark, root) == [0, 1]
    assert sorted(tuple(r) for r in versioned.read_latest(spark, root).collect()) == [("x", 1), ("y", 2)]
    assert sorted(tuple(r) for r in versioned.read_latest(spark, root, below=1).collect()) == [("x", 1)]


def test_writer_keeps_two_of_its_own_versions(spark):
    root = tempfile.mkdtemp(prefix="versions-")
    df = spark.createDataFrame([("x", 1)], "k string, n int")
    # A version left by an earlier run stays.
    versioned.write_version(df, root, 0)
    w = versioned.Writer(spark, root)
    for k in range(1, 6):
        w.write(df, k)
    w.write(df, 5)
    assert versioned.versions(spark, root) == [0, 4, 5]

"""Daily team sentiment kept current while news rows arrive as a stream.

Each micro-batch is scored with the batch operators (team mentions, lexicon scores) and reduced to
a partial state per (league, team, day): the count, mean and sum of squared deviations (M2) of the
combined score, and sums of the two scorer values. Two states merge exactly (Chan's pairwise update of
mean and M2, which stays exact where a sum of squares would cancel), so rows may arrive in any order and
in any batch sizes, and a row published long before the others still lands on its own day. The merged sums are kept as a
versioned table, one version per batch id, which makes a restart neither lose nor double count rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import news
from courtside.streaming import versioned

KEYS = ["league", "team_abbr", "date"]
STATE_SCHEMA = "league string, team_abbr string, date date, n bigint, mean double, m2 double, sp double, sv double"


def partial_sums(articles: DataFrame, league_sets: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per (league, team, day) state of one batch of raw article rows."""
    rows = news.team_mentions(news.article_rows(articles), league_sets)
    sc = news.lexicon_scores(rows, lexicon, carry=("league", "published_date", "mentioned_teams"))
    sc = sc.withColumn("c", news.combined_sentiment(F.col("polarity"), F.col("valence")))
    x = sc.select("league", F.col("published_date").alias("date"), "c", "polarity", "valence",
                  F.explode("mentioned_teams").alias("team_abbr"))
    return x.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"), F.avg("c").alias("mean"),
                                (F.var_pop("c") * F.count(F.lit(1))).alias("m2"),
                                F.sum("polarity").alias("sp"), F.sum("valence").alias("sv"))


def merge(state: DataFrame | None, update: DataFrame) -> DataFrame:
    """Merge two states with at most one row per key each (a full outer join on the keys)."""
    if state is None:
        return update
    a, b = state.alias("a"), update.alias("b")
    j = a.join(b, KEYS, "full_outer")
    na, nb = F.coalesce(F.col("a.n"), F.lit(0)), F.coalesce(F.col("b.n"), F.lit(0))
    n = na + nb
    delta = F.col("b.mean") - F.col("a.mean")
    mean = (F.when(F.col("a.n").isNull(), F.col("b.mean")).when(F.col("b.n").isNull(), F.col("a.mean"))
            .otherwise(F.col("a.mean") + delta * nb / n))
    m2 = (F.when(F.col("a.n").isNull(), F.col("b.m2")).when(F.col("b.n").isNull(), F.col("a.m2"))
          .otherwise(F.col("a.m2") + F.col("b.m2") + delta * delta * na * nb / n))

    def add(c):
        return F.when(F.col(f"a.{c}").isNull(), F.col(f"b.{c}")).when(F.col(f"b.{c}").isNull(), F.col(f"a.{c}")) \
            .otherwise(F.col(f"a.{c}") + F.col(f"b.{c}"))
    return j.select(*KEYS, n.cast("bigint").alias("n"), mean.alias("mean"), m2.alias("m2"),
                    add("sp").alias("sp"), add("sv").alias("sv"))


def finish(state: DataFrame) -> DataFrame:
    """Means, counts and sample deviations (0 for one row) from the state."""
    n = F.col("n").cast("double")
    var = F.greatest(F.lit(0.0), F.col("m2") / (n - 1))
    return state.select(*KEYS, F.col("mean").alias("avg_sentiment"), F.col("n").alias("news_count"),
                        F.when(F.col("n") > 1, F.sqrt(var)).otherwise(F.lit(0.0)).alias("sentiment_std"),
                        (F.col("sv") / n).alias("avg_valence"), (F.col("sp") / n).alias("avg_polarity"))


def run(spark: SparkSession, source: str, league_sets: DataFrame, lexicon: DataFrame, table_root: str,
        checkpoint: str, max_files_per_trigger: int | None = None, glob: str | None = None, schema=None) -> DataFrame:
    """Stream the Parquet article rows under ``source`` into the versioned sums until no input is left,
    and return the daily table."""
    reader = spark.readStream.schema(schema or spark.read.parquet(source).schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    sets = league_sets.cache()

    writer = versioned.Writer(spark, table_root)

    def apply(batch: DataFrame, batch_id: int):
        state = versioned.read_latest(spark, table_root, below=batch_id, schema=STATE_SCHEMA)
        writer.write(merge(state, partial_sums(batch, sets, lexicon)), batch_id)

    q = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    sets.unpersist()
    return current(spark, table_root)


def current(spark: SparkSession, table_root: str) -> DataFrame:
    latest = versioned.read_latest(spark, table_root, schema=STATE_SCHEMA)
    if latest is None:
        latest = spark.createDataFrame([], STATE_SCHEMA)
    return finish(latest)

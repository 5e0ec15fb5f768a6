"""Jobs over news snapshots: article rows, team matching, lexicon scores, daily sentiment and injuries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import news
from courtside.operators.games import game_leaders
from courtside.operators.teams import directory_teams, league_keyword_sets, team_keywords as keywords_of
from courtside.operators.summaries import one_row
from courtside.session import work_folder
from courtside.sources.sinks import write_table
from courtside.sources.tables import read_scoreboards, read_table

DEFAULT_AS_OF = "2024-03-01"


def articles(spark: SparkSession, folder: str) -> DataFrame:
    return news.article_rows(read_table(spark, folder, "news_articles"))


def teams(spark: SparkSession, folder: str) -> DataFrame:
    return directory_teams(read_table(spark, folder, "team_directory"))


def league_sets(spark: SparkSession, folder: str) -> DataFrame:
    return league_keyword_sets(keywords_of(teams(spark, folder)))


def lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sentiment_lexicon")


def article_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Article rows with file date and a publication date falling back to it."""
    return articles(spark, folder).select("snapshot_file", "position", "article_id", "headline", "description",
                                          "file_date", "published_ts", "published_date")


def article_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One row per article, however often snapshots repeat it, with its newest text and when it was seen."""
    return news.article_catalog(read_table(spark, folder, "news_articles"))


def team_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Matching keywords of every directory team."""
    return keywords_of(teams(spark, folder)).select("league", "team_id", "abbreviation", "keywords")


def mentions(spark: SparkSession, folder: str) -> DataFrame:
    return news.team_mentions(articles(spark, folder), league_sets(spark, folder))


def team_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Teams each article mentions, by substring match of their keywords, within its league."""
    return mentions(spark, folder).select("snapshot_file", "position", "article_id", "mentioned_teams",
                                          "num_teams_mentioned")


def team_articles(spark: SparkSession, folder: str) -> DataFrame:
    """One row per article and team named by display name or abbreviation."""
    return news.team_articles(articles(spark, folder), league_sets(spark, folder)).select(
        "snapshot_file", "position", "article_id", "team_id")


def scored(spark: SparkSession, folder: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Mentions and both lexicon scores of every article row, plus the combined score."""
    m = mentions(spark, folder)
    s = news.lexicon_scores(m, lexicon(spark, folder), carry=carry)
    return s.withColumn("combined", news.combined_sentiment(F.col("polarity"), F.col("valence")))


def polarity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon polarity, subjectivity and matched word count of each article row."""
    return news.lexicon_scores(articles(spark, folder), lexicon(spark, folder)).select(
        "snapshot_file", "position", "article_id", "polarity", "subjectivity", "matched")


def valence_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compound valence in [-1, 1] with positive, negative and neutral shares of each article row."""
    return news.lexicon_scores(articles(spark, folder), lexicon(spark, folder)).select(
        "snapshot_file", "position", "article_id", "compound", "positive", "negative", "neutral")


def combined_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Polarity, simple valence and their combination of each article row."""
    s = news.lexicon_scores(articles(spark, folder), lexicon(spark, folder))
    return s.select("snapshot_file", "position", "polarity", "valence",
                    news.combined_sentiment(F.col("polarity"), F.col("valence")).alias("combined"))


def article_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Every article row scored by both scorers, with its mentions and combined sentiment."""
    return scored(spark, folder, carry=("league", "published_date", "mentioned_teams")).select(
        "snapshot_file", "position", "article_id", "league", "published_date", "mentioned_teams",
        "polarity", "subjectivity", "valence", "compound", "positive", "negative", "neutral", "combined")


def daily(spark: SparkSession, folder: str) -> DataFrame:
    s = scored(spark, folder, carry=("league", "published_date", "mentioned_teams"))
    return news.daily_team_sentiment(s)


def daily_team_sentiment(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per team and publication day: mean sentiment, count, spread and rolling windows.

    Writes the scored articles and the daily table under ``out`` (or a new folder under the shared checkpoint
    folder) and returns the daily table as written.
    """
    path = out or work_folder(spark, "team-sentiment")
    write_table(scored(spark, folder, carry=("league", "published_date", "mentioned_teams")), f"{path}/articles")
    write_table(news.daily_team_sentiment(spark.read.parquet(f"{path}/articles")), f"{path}/daily")
    return spark.read.parquet(f"{path}/daily")


def sentiment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row overview of scored news and of the daily team table."""
    m = mentions(spark, folder).agg(
        F.count(F.lit(1)).alias("articles"),
        F.count_if(F.col("num_teams_mentioned") > 0).alias("articles_with_mentions"),
        F.min("published_date").alias("first_date"), F.max("published_date").alias("last_date"))
    d = daily(spark, folder).agg(
        F.count(F.lit(1)).alias("team_days"),
        F.count_distinct("league", "team_abbr").alias("teams"),
        F.avg("avg_sentiment").alias("mean_daily"), F.min("avg_sentiment").alias("min_daily"),
        F.max("avg_sentiment").alias("max_daily"))
    return one_row(m, d)


def injury_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Injury keywords found in each article row and its severity."""
    return news.injury_signals(articles(spark, folder)).select(
        "snapshot_file", "position", "article_id", "keywords", "severity")


def player_injuries(spark: SparkSession, folder: str) -> DataFrame:
    """Which players the news reports as injured, once for each article."""
    newest = news.article_rows(news.newest_by_league(read_table(spark, folder, "news_articles")))
    return news.player_injuries(newest, game_leaders(read_scoreboards(spark, folder, "leaders")))


def reports(spark: SparkSession, folder: str) -> DataFrame:
    return news.injury_reports(news.injury_signals(articles(spark, folder)), league_sets(spark, folder))


def injury_reports(spark: SparkSession, folder: str) -> DataFrame:
    """One report per keyword hit, credited to the first team of the league named in the text."""
    return reports(spark, folder)


def injury_impact(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Time-decayed injury burden of every directory team at a cut-off date."""
    return news.injury_impact(reports(spark, folder), teams(spark, folder), as_of)


def team_news_sentiment(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Mean polarity of each team's articles, overall and in the week before the cut-off."""
    return news_by_team(spark, folder, as_of)


def news_by_team(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    # Teams are matched per article row first; the small id array rides through the token pass, so the
    # per-team pairs come out of the scores with no join back to the article table.
    a = news.article_team_ids(articles(spark, folder), league_sets(spark, folder))
    pol = news.lexicon_scores(a, lexicon(spark, folder), carry=("published_ts", "article_team_ids"))
    pairs = pol.select("published_ts", "polarity", F.explode("article_team_ids").alias("team_id"))
    return news.team_news_sentiment(pairs, teams(spark, folder), as_of)


SQL_PARAMS = {"injury_impact": {"as_of": DEFAULT_AS_OF}, "team_news_sentiment": {"as_of": DEFAULT_AS_OF}}

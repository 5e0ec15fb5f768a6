"""News articles: flattening, team matching, lexicon scoring, injury signals and daily team sentiment.

Articles are the largest table. Every operator here is either narrow (per article row, using only the
row and a broadcast dimension) or an aggregation whose partial step runs before the shuffle:

* team matching looks for all keywords of a league at once in its articles, so the cost per article
  hardly depends on the number of teams or leagues;
* lexicon scoring explodes tokens next to a broadcast lexicon and sums them back per article; the
  tokens of an article sit in one partition, so the partial aggregate leaves one row per article
  before any exchange;
* the daily roll-up explodes the few mentioned teams of each article and aggregates per team and day.

Row identity is (snapshot_file, position): article ids repeat across snapshots and one evergreen id
holds a large share of all rows, so article_id is never used as a grouping key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.parse import file_date, iso_utc, prefix_before
from courtside.functions.phrases import phrases_within
from courtside.session import written

ARTICLE_KEY = ("snapshot_file", "position")
# Maximal runs of letters or apostrophes.
TOKEN_PATTERN = r"[\p{L}']+"

# Injury keywords in match order with their severity level; the first hit decides an article's severity.
INJURY_KEYWORDS = (
    ("out", "high"), ("ruled out", "high"), ("sidelined", "high"), ("surgery", "high"),
    ("questionable", "medium"), ("doubtful", "medium"),
    ("probable", "low"), ("game-time decision", "low"),
    ("injury", "unknown"), ("injured", "unknown"), ("hurt", "unknown"), ("recovering", "unknown"),
    ("rehabilitation", "unknown"), ("sprain", "unknown"), ("strain", "unknown"),
)
# Weight of a report by severity in the injury burden.
SEVERITY_WEIGHTS = {"high": 1.0, "medium": 0.6, "low": 0.3, "unknown": 0.4}


def article_text(headline: Column, description: Column) -> Column:
    """Lower-cased 'headline description' with NULL parts as ''."""
    return F.lower(F.concat(F.coalesce(headline, F.lit("")), F.lit(" "), F.coalesce(description, F.lit(""))))


def article_catalog(news: DataFrame) -> DataFrame:
    """One row per article id: how often and when it was seen, and the text of its newest row.

    Rows are reduced per article and snapshot first, so an article that most snapshots repeat stays cheap.
    """
    order = F.struct(iso_utc(F.col("last_modified")).alias("modified"), "snapshot_file", "position")
    text = F.struct("type", "headline", "description", "published")
    seen = news.groupBy("article_id", "snapshot_file").agg(
        F.count(F.lit(1)).alias("n"), F.max(order).alias("newest"), F.max_by(text, order).alias("text"))
    day = file_date(F.col("snapshot_file"), "news_")
    return seen.groupBy("article_id").agg(
        F.sum("n").alias("appearances"), F.count("snapshot_file").alias("snapshots"), F.min(day).alias("first_seen"),
        F.max(day).alias("last_seen"), F.max_by("text", "newest").alias("text")).select(
        "article_id", "appearances", "snapshots", "first_seen", "last_seen", "text.*")


def newest_by_league(news: DataFrame) -> DataFrame:
    """The newest row of every article in each league, chosen as in the catalog."""
    order = F.struct(iso_utc(F.col("last_modified")).alias("modified"), "snapshot_file", "position")
    league = prefix_before(F.col("snapshot_file"), "/news/")
    return news.groupBy(league.alias("_league"), "article_id").agg(
        F.max_by(F.struct(*[c for c in news.columns if c != "article_id"]), order).alias("_row")).select("article_id", "_row.*")


def article_rows(news: DataFrame) -> DataFrame:
    """One row per article row: file date, parsed publication time and the date used for roll-ups."""
    ts = iso_utc(F.col("published"))
    fd = file_date(F.col("snapshot_file"), "news_")
    return news.select(
        "snapshot_file", "position", "article_id",
        F.coalesce(F.col("headline"), F.lit("")).alias("headline"),
        F.coalesce(F.col("description"), F.lit("")).alias("description"),
        fd.alias("file_date"), ts.alias("published_ts"),
        F.coalesce(F.to_date(ts), fd).alias("published_date"),
        prefix_before(F.col("snapshot_file"), "/news/").alias("league"),
        F.col("published"),
    )


def _lists(row: np.ndarray, place: np.ndarray, rows: int, values: pa.Array) -> pa.Array:
    """For each of ``rows`` rows, the ``values`` at its places; ``row`` ascends."""
    ends = np.bincount(row, minlength=rows).cumsum()
    return pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), values.take(pa.array(place)))


def _named_teams(text: Column, league: Column, league_sets: DataFrame, phrases: str, value: str) -> Column:
    """The ``value`` of every team of the article's league with any of its ``phrases`` inside the text, in their order.

    The teams are a small table that every task holds. All phrases of a league are looked for at once in all of its texts.
    """
    values, sets = [], {}
    for r in league_sets.where("league is not null").select("league", "teams").collect():
        named = [(p, i) for i, t in enumerate(r.teams or (), len(values)) for p in t[phrases] or () if p]
        values += [t[value] for t in r.teams or ()]
        sets[r.league] = [p for p, _ in named], [i for _, i in named]
    values = pa.array(values, pa.string())

    def find(texts: pa.Array, leagues: pa.Array) -> pa.Array:
        found = [np.zeros((2, 0), int)]
        for own in leagues.unique().to_pylist():
            if own in sets:
                rows = np.flatnonzero(pc.fill_null(pc.equal(leagues, own), False))
                row, team = phrases_within(texts.take(pa.array(rows)), *sets[own])
                found.append(np.stack([rows[row], team]))
        row, team = np.concatenate(found, 1)
        order = row.argsort(kind="stable")
        return _lists(row[order], team[order], len(texts), values)
    return F.arrow_udf(find, "array<string>")(text, league)


def team_mentions(articles: DataFrame, league_sets: DataFrame) -> DataFrame:
    """Sorted distinct abbreviations of teams with any keyword inside the article text; unmatched kept."""
    named = _named_teams(article_text(F.col("headline"), F.col("description")), F.col("league"), league_sets,
                         "keywords", "abbreviation")
    return (articles.withColumn("_named", named)
            .withColumn("mentioned_teams", F.array_sort(F.array_distinct("_named"))).drop("_named")
            .withColumn("num_teams_mentioned", F.size("mentioned_teams")))


def article_team_ids(articles: DataFrame, league_sets: DataFrame) -> DataFrame:
    """Add ``article_team_ids``: ids of teams whose display name or abbreviation is in the headline or,
    separately, in the description (case-insensitive). The match is per row, with no explode."""
    part = lambda c: F.lower(F.coalesce(F.col(c), F.lit("")))
    # No name reaches over the character between both parts.
    text = F.concat(part("headline"), F.lit("\0"), part("description"))
    return articles.withColumn("article_team_ids", _named_teams(text, F.col("league"), league_sets, "names", "team_id"))


def team_articles(articles: DataFrame, league_sets: DataFrame) -> DataFrame:
    """One row per article and team whose display name or abbreviation is in the headline or description."""
    a = article_team_ids(articles, league_sets)
    return a.select(*[c for c in a.columns if c != "article_team_ids"],
                    F.explode("article_team_ids").alias("team_id"))


def _lexicon_parts(lexicon: DataFrame):
    words = lexicon.where(F.col("kind") == "word").select(
        F.col("token").alias("w_token"), F.col("valence").alias("w_valence"),
        F.col("polarity").alias("w_polarity"), F.col("subjectivity").alias("w_subjectivity"))
    mods = lexicon.where(F.col("kind").isin("degree", "negator")).select(
        F.col("token").alias("m_token"), F.col("kind").alias("m_kind"), F.col("intensity").alias("m_intensity"))
    return words, mods


def lexicon_scores(articles: DataFrame, lexicon: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Polarity, subjectivity, matched count and simple valence of every article row.

    Tokens are maximal runs of letters or apostrophes in the lower-cased text. A lexicon word scores its
    polarity, multiplied by the intensity of the immediately preceding token when that one is a degree
    word or a negator, clamped to [-1, 1]; polarity and subjectivity are means over scoring tokens (0
    without any). ``valence`` is the clamped sum of word valences over 4.

    The compound valence (negation, degree words, capitals, exclamation marks, contrast) comes out of
    the same token pass as ``compound``, with its positive, negative and neutral shares.

    ``carry`` names small per-article columns (league, dates, mentions) passed through unchanged, so
    later steps need no join back to the article table.
    """
    text_raw = F.concat(F.coalesce(F.col("headline"), F.lit("")), F.lit(" "),
                        F.coalesce(F.col("description"), F.lit("")))
    raw_tokens = F.regexp_extract_all(text_raw, F.lit(TOKEN_PATTERN), 0)
    tokens = F.regexp_extract_all(F.lower(text_raw), F.lit(TOKEN_PATTERN), 0)
    keys = ["snapshot_file", "position", "article_id"]
    a = articles.select(
        *keys, *carry, tokens.alias("_tok"), raw_tokens.alias("_raw"),
        (F.length(text_raw) - F.length(F.replace(text_raw, F.lit("!"), F.lit("")))).alias("_bangs"),
        (F.upper(text_raw) == text_raw).alias("_all_caps"),
    )
    # The position of the last contrast word; tokens before it weigh half, after it one and a half.
    last_but = F.when(F.array_contains("_tok", "but"),
                      F.size("_tok") - F.array_position(F.reverse("_tok"), "but") + 1).otherwise(F.lit(0))
    # Only lexicon words score, so that all other tokens end at the first join. The first position stays for every
    # article and brings the number of its tokens; an article without tokens has it as well.
    x = a.select(*keys, *carry, "_bangs", "_all_caps", last_but.alias("_but"), "_tok", "_raw",
                 F.posexplode_outer("_tok").alias("_p", "tok"))
    words, mods = _lexicon_parts(lexicon)
    first = F.coalesce(F.col("_p"), F.lit(0)) == 0
    x = x.join(words, x["tok"] == words["w_token"], "left").where(F.col("w_token").isNotNull() | first)
    before = lambda k: F.when(F.col("_p") >= k, F.get("_tok", F.col("_p") - k))
    x = x.select(*keys, *carry, "_bangs", "_all_caps", "_but", *words.columns, (F.col("_p") + 1).alias("i"),
                 F.get("_raw", F.col("_p")).alias("raw"), *[before(k).alias(f"prev{k}") for k in (1, 2, 3)],
                 F.when(first, F.greatest(F.size("_tok"), F.lit(0))).alias("_n"))
    x = x.join(mods, x["prev1"] == mods["m_token"], "left")
    # A negator two or three tokens back still turns the valence: "not very great".
    for k in (2, 3):
        back = mods.where(F.col("m_kind") == "negator").select(F.col("m_token").alias(f"n{k}_token"),
                                                               F.col("m_intensity").alias(f"n{k}_intensity"))
        x = x.join(back, F.col(f"prev{k}") == F.col(f"n{k}_token"), "left")
    # A lexicon word with a missing score scores 0; a modifier with a missing intensity leaves it as is.
    pol = clamp01_signed(F.coalesce(F.col("w_polarity"), F.lit(0.0)) * F.coalesce(F.col("m_intensity"), F.lit(1.0)))
    # Compound valence of one token: modifier, capitals emphasis and contrast weight.
    raw_is_caps = (F.col("raw") == F.upper(F.col("raw"))) & (F.col("raw") != F.lower(F.col("raw")))
    v = F.when(F.col("w_token").isNotNull(), F.coalesce(F.col("w_valence"), F.lit(0.0))) \
        * F.coalesce(F.col("m_intensity"), F.lit(1.0)) \
        * F.coalesce(F.col("n2_intensity"), F.lit(1.0)) * F.coalesce(F.col("n3_intensity"), F.lit(1.0))
    v = F.when(raw_is_caps & ~F.col("_all_caps"), v + F.signum(v) * F.lit(CAPS_BOOST)).otherwise(v)
    v = v * F.when(F.col("_but") == 0, 1.0).when(F.col("i") < F.col("_but"), 0.5) \
        .when(F.col("i") > F.col("_but"), 1.5).otherwise(1.0)
    x = x.select(*keys, *carry, "_bangs", "_n", "w_token", "w_valence", "w_subjectivity",
                 pol.alias("pol"), v.alias("v"))
    # Carried columns and the per-article counters are functions of the key, so they join the grouping
    # key; the buffers stay fixed-width and the partial aggregate remains a hash aggregate.
    agg = x.groupBy(*keys, *carry, "_bangs").agg(
        F.coalesce(F.avg(F.when(F.col("w_token").isNotNull(), F.col("pol"))), F.lit(0.0)).alias("polarity"),
        F.coalesce(F.avg(F.when(F.col("w_token").isNotNull(), F.coalesce(F.col("w_subjectivity"), F.lit(0.0)))),
                   F.lit(0.0)).alias("subjectivity"),
        F.count("w_token").cast("int").alias("matched"),
        F.coalesce(F.sum("w_valence"), F.lit(0.0)).alias("_vsum"),
        F.coalesce(F.sum("v"), F.lit(0.0)).alias("_s"),
        F.coalesce(F.sum(F.when(F.col("v") > 0, F.col("v") + 1)), F.lit(0.0)).alias("_pos"),
        F.coalesce(F.sum(F.when(F.col("v") < 0, F.col("v") - 1)), F.lit(0.0)).alias("_neg"),
        (F.sum("_n") - F.count_if(F.col("v") != 0)).alias("_neu"),
    )
    s = F.col("_s") + F.signum(F.col("_s")) * F.least(F.col("_bangs"), F.lit(4)) * F.lit(BANG_BOOST)
    total = F.col("_pos") - F.col("_neg") + F.col("_neu")
    return agg.select(
        *keys, *carry, "polarity", "subjectivity", "matched",
        clamp01_signed(F.col("_vsum") / 4.0).alias("valence"),
        clamp01_signed(s / F.sqrt(s * s + F.lit(COMPOUND_ALPHA))).alias("compound"),
        F.coalesce(F.try_divide(F.col("_pos"), total), F.lit(0.0)).alias("positive"),
        F.coalesce(F.try_divide(-F.col("_neg"), total), F.lit(0.0)).alias("negative"),
        F.coalesce(F.try_divide(F.col("_neu").cast("double"), total), F.lit(0.0)).alias("neutral"),
    )


# Constants of the compound valence: capitals emphasis per token, emphasis per exclamation mark (at most
# four count) and the normalisation constant of s / sqrt(s^2 + alpha).
CAPS_BOOST = 0.733
BANG_BOOST = 0.292
COMPOUND_ALPHA = 15.0


def clamp01_signed(x: Column) -> Column:
    """Clamp to [-1, 1] keeping NULL."""
    return F.when(x.isNull(), F.lit(None)).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), x)))


def combined_sentiment(polarity: Column, valence: Column) -> Column:
    """Mean of the two scores when both are non-zero, else their sum (0 when both are 0)."""
    return F.when((polarity != 0) & (valence != 0), (polarity + valence) / 2.0).otherwise(polarity + valence)


def daily_team_sentiment(scored: DataFrame, calendar_days: bool = False) -> DataFrame:
    """Per league, team and publication day: mean combined score, count, sample spread, scorer means,
    then rolling 3- and 7-row means and a 3-row volume per team.

    ``scored`` has league, published_date, mentioned_teams, combined, polarity and valence per article
    row. With ``calendar_days`` the rolling windows span calendar days instead of rows.
    """
    x = scored.select("league", F.col("published_date").alias("date"), "combined", "polarity", "valence",
                      F.explode("mentioned_teams").alias("team_abbr"))
    daily = x.groupBy("league", "team_abbr", "date").agg(
        F.avg("combined").alias("avg_sentiment"),
        F.count(F.lit(1)).alias("news_count"),
        F.coalesce(F.stddev_samp("combined"), F.lit(0.0)).alias("sentiment_std"),
        F.avg("valence").alias("avg_valence"),
        F.avg("polarity").alias("avg_polarity"),
    )
    w = Window.partitionBy("league", "team_abbr").orderBy("date")
    if calendar_days:
        w = Window.partitionBy("league", "team_abbr").orderBy(F.unix_date(F.col("date")))
        w3, w7 = w.rangeBetween(-2, 0), w.rangeBetween(-6, 0)
    else:
        w3, w7 = w.rowsBetween(-2, 0), w.rowsBetween(-6, 0)
    return daily.select(
        "league", "team_abbr", "date", "avg_sentiment", "news_count", "sentiment_std", "avg_valence",
        "avg_polarity",
        F.avg("avg_sentiment").over(w3).alias("sentiment_3day"),
        F.avg("avg_sentiment").over(w7).alias("sentiment_7day"),
        F.sum("news_count").over(w3).cast("double").alias("news_volume_3day"),
    )


def injury_signals(articles: DataFrame, keywords=INJURY_KEYWORDS) -> DataFrame:
    """Injury keywords found in each article (in list order) and the level of the first hit.

    All keywords are looked for at once, so that the text is put together and read only once.
    """
    phrases = [k for k, _ in keywords]

    def find(texts: pa.Array) -> pa.Array:
        return _lists(*phrases_within(texts, phrases, list(range(len(phrases)))), len(texts), pa.array(phrases, pa.string()))
    hits = F.arrow_udf(find, "array<string>")(article_text(F.col("headline"), F.col("description")))
    level = F.coalesce(*[F.when(F.get("keywords", F.lit(0)) == k, F.lit(s)) for k, s in keywords])
    return articles.withColumn("keywords", hits).withColumn("severity", level)


WORD = r"[\p{L}\p{N}]"


def _plain(text: Column) -> Column:
    """Lower-cased text in which any run of white space is one space."""
    return F.trim(F.regexp_replace(F.lower(text), r"[\s\p{Z}]+", " "))


def player_injuries(articles: DataFrame, leaders: DataFrame, keywords=INJURY_KEYWORDS) -> DataFrame:
    """Injured players by league and article: those whose full name stands in it together with an injury keyword.

    ``articles`` has one row per league and article. Players come from the ``leaders`` of games, under the team that
    they led most often. Names and keywords count as whole words. Only articles with a keyword are split into words,
    and each word meets the names that begin with it, so no article is held against a whole league of players. Words
    travel without their article, whose text is fetched for the names that may stand in it.
    """
    whole = lambda phrase: F.concat(F.lit(rf"(?<!{WORD})\Q"), phrase, F.lit(rf"\E(?!{WORD})"))
    text = F.col("text")
    hurt = articles.withColumn("text", _plain(article_text(F.col("headline"), F.col("description"))))
    hurt = hurt.withColumn("severity", F.coalesce(*[F.when(text.rlike(rf"(?<!{WORD})\Q{k}\E(?!{WORD})"), s) for k, s in keywords]))
    hurt = written(hurt.where("severity is not null").select("league", "article_id", "published_date", "severity", "text"))
    words = hurt.select("league", F.col("article_id").alias("_id"),
                        F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(f"{WORD}+"), 0))).alias("first"))

    led = leaders.where("player <> ''").groupBy("league", "player", "team_id").agg(F.count(F.lit(1)).alias("n"))
    players = led.groupBy("league", "player").agg(F.min(F.struct(-F.col("n"), F.isnull("team_id"), "team_id"))["team_id"].alias("team_id"))
    players = players.withColumn("name", _plain(F.col("player"))).withColumn("first", F.regexp_extract("name", f"{WORD}+", 0))
    maybe = words.join(players, ["league", "first"]).withColumnRenamed("league", "_league")
    same_article = (F.col("league") == F.col("_league")) & F.col("article_id").eqNullSafe(F.col("_id"))
    found = maybe.join(hurt, same_article).where(F.regexp_like("text", whole(F.col("name"))))
    return found.select("league", "article_id", "player", "team_id", "severity", F.col("published_date").alias("report_date"))


def injury_reports(signals: DataFrame, league_sets: DataFrame) -> DataFrame:
    """One report per keyword hit, credited to the first team (by abbreviation) named in the text."""
    text = article_text(F.col("headline"), F.col("description"))
    a = signals.withColumn("_teams", _named_teams(text, F.col("league"), league_sets, "names", "team_id"))
    return a.select(
        "snapshot_file", "position", F.explode(F.when(F.size("_teams") > 0, F.col("keywords"))).alias("keyword"),
        F.get("_teams", F.lit(0)).alias("team_id"), F.col("published_date").alias("report_date"),
        "severity", "headline",
    )


def injury_impact(reports: DataFrame, teams: DataFrame, as_of) -> DataFrame:
    """Weighted, time-decayed burden per team at ``as_of``: min(3, sum weight x max(0.1, 1 - age/14))."""
    day = F.lit(as_of).cast("date")
    age = F.datediff(day, F.col("report_date"))
    weight = F.coalesce(*[F.when(F.col("severity") == s, F.lit(w)) for s, w in SEVERITY_WEIGHTS.items()],
                        F.lit(SEVERITY_WEIGHTS["unknown"]))
    r = reports.where((F.col("report_date") <= day) & (age <= 14)).select(
        "team_id", (weight * F.greatest(F.lit(0.1), 1 - age / 14.0)).alias("w"))
    per = r.groupBy("team_id").agg(F.count(F.lit(1)).alias("reports"), F.sum("w").alias("burden"))
    t = teams.select("team_id").distinct()
    j = t.join(per, "team_id", "left")
    return j.select("team_id", F.coalesce("reports", F.lit(0)).cast("bigint").alias("reports"),
                    F.least(F.lit(3.0), F.coalesce("burden", F.lit(0.0))).alias("impact"))


def team_news_sentiment(pairs: DataFrame, teams: DataFrame, as_of) -> DataFrame:
    """Mean polarity of each team's articles up to ``as_of``, overall and in the last 7 days; 0 without."""
    cut = F.lit(as_of).cast("timestamp_ntz")
    p = pairs.where(F.col("published_ts").isNull() | (F.col("published_ts") <= cut))
    recent = F.col("published_ts") >= cut - F.expr("INTERVAL 7 DAYS")
    per = p.groupBy("team_id").agg(
        F.avg("polarity").alias("news_sentiment"), F.count(F.lit(1)).alias("news_count"),
        F.avg(F.when(recent, F.col("polarity"))).alias("recent_news_sentiment"))
    t = teams.select("team_id").distinct()
    j = t.join(per, "team_id", "left")
    return j.select("team_id", F.coalesce("news_sentiment", F.lit(0.0)).alias("news_sentiment"),
                    F.coalesce("news_count", F.lit(0)).cast("bigint").alias("news_count"),
                    F.coalesce("recent_news_sentiment", F.lit(0.0)).alias("recent_news_sentiment"))

"""courtside: a Spark-native analytics engine for team-sport results, news and game prediction.

The package turns landed scoreboard, team and news documents into tables, computes each team's form
before every game, scores news for sentiment and injury signals, joins these into matchup features,
and trains, tunes, evaluates and applies game-outcome classifiers -- all as DataFrame plans and
Spark MLlib pipelines.

Layout:
    sources/    readers of the landed tables and raw JSON documents, and the table writers
    functions/  column-level helpers: parsing, calendar, text and keyword expressions
    operators/  DataFrame -> DataFrame building blocks (games, form, news, teams, matchups)
    plans/      end-to-end jobs taking (spark, folder) and returning a DataFrame, with their SQL
    streaming/  incremental versions of the daily sentiment roll-up and the games table
    models/     feature preparation, training, tuning, evaluation and model persistence
"""

__version__ = "0.1.0"

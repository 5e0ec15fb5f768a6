"""Calendar features of a game time, all computed on the UTC date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clamp01(x: Column) -> Column:
    """Clamp to [0, 1] keeping NULL as NULL (``least``/``greatest`` alone would skip NULL)."""
    return F.when(x.isNull(), F.lit(None)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), x)))


def calendar_columns(ts: Column) -> dict[str, Column]:
    """month, day_of_week (Monday 0), day_of_year, weekend, Christmas period and New Year flags."""
    d = F.to_date(ts)
    dow = F.weekday(d)
    return {
        "month": F.month(d),
        "day_of_week": dow,
        "day_of_year": F.dayofyear(d),
        "is_weekend": F.when(dow >= 5, 1).otherwise(0),
        "is_christmas_period": F.when((F.month(d) == 12) & (F.dayofmonth(d) >= 20), 1).otherwise(0),
        "is_new_year": F.when((F.month(d) == 1) & (F.dayofmonth(d) <= 7), 1).otherwise(0),
    }


def season_progress_fixed(ts: Column) -> Column:
    """Whole days since 15 October over the days to the next 15 April, clamped to [0, 1].

    January to September count from the previous year's 15 October.
    """
    d = F.to_date(ts)
    start_year = F.year(d) - F.when(F.month(d) < 10, 1).otherwise(0)
    start = F.make_date(start_year, F.lit(10), F.lit(15))
    end = F.make_date(start_year + 1, F.lit(4), F.lit(15))
    return clamp01(F.datediff(d, start) / F.datediff(end, start))


def season_progress_monthly(ts: Column) -> Column:
    """October 0/7 rising by 1/7 a month to April at 6/7; May to September 0."""
    m = F.month(F.to_date(ts))
    return (F.when(m >= 10, (m - 10) / 7.0)
            .when(m <= 4, (m + 2) / 7.0)
            .otherwise(F.lit(0.0)))


def season_start_year(ts: Column) -> Column:
    """Season start year: the previous year for January to July, else the same year."""
    d = F.to_date(ts)
    return F.year(d) - F.when(F.month(d) <= 7, 1).otherwise(0)


def season_label(start_year: Column) -> Column:
    """'2023-24' style season name from its start year."""
    return F.format_string("%d-%02d", start_year, (start_year + 1) % 100)

"""Declared schemas of the three input tables.

Files bind to these by column name, never by position, and every column is
cast to its declared type, so column order and extra columns in a file do not
matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DELIVERIES = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("match_no", T.IntegerType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("venue", T.StringType()),
    T.StructField("innings", T.IntegerType()),
    T.StructField("ball_seq", T.IntegerType()),
    T.StructField("over", T.DoubleType()),
    T.StructField("batting_team", T.StringType()),
    T.StructField("bowling_team", T.StringType()),
    T.StructField("striker", T.StringType()),
    T.StructField("non_striker", T.StringType()),
    T.StructField("bowler", T.StringType()),
    T.StructField("runs_of_bat", T.IntegerType()),
    T.StructField("extras", T.IntegerType()),
    T.StructField("wides", T.IntegerType()),
    T.StructField("noballs", T.IntegerType()),
    T.StructField("byes", T.IntegerType()),
    T.StructField("legbyes", T.IntegerType()),
    T.StructField("wicket_type", T.StringType()),
    T.StructField("player_dismissed", T.StringType()),
    T.StructField("final_or_needed_score", T.IntegerType()),
    T.StructField("ball_time", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

# The columns the rating metrics read; a feed file must carry at least these.
RATING_COLUMNS = (
    "match_id", "match_no", "venue", "innings", "over", "bowler", "runs_of_bat",
    "extras", "legbyes", "byes", "wicket_type", "player_dismissed", "final_or_needed_score",
)

BATTER_AVERAGES = T.StructType([
    T.StructField("Player", T.StringType()),
    T.StructField("Average", T.DoubleType()),
])

VENUE_DETAILS = T.StructType([
    T.StructField("venue_name", T.StringType()),
    T.StructField("pitch_surface_type", T.StringType()),
    T.StructField("pitch_characteristics", T.StringType()),
    T.StructField("typical_score_range", T.StringType()),
    T.StructField("second_innings_behavior", T.StringType()),
    T.StructField("weather_conditions", T.StringType()),
    T.StructField("thriving_bowler_type", T.StringType()),
])


def conform(df: DataFrame, schema: T.StructType, required: tuple = ()) -> DataFrame:
    """Select ``schema``'s columns by name and cast each to its declared type.

    Columns the file lacks become NULL unless listed in ``required``, in which
    case their absence is an error.  Extra file columns are dropped.
    """
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"input lacks required columns: {missing}")
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f"`{f.name}`").cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)

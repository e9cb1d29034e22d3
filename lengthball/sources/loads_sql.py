"""Independent DuckDB SQL for the loaders: each publishes its input file's rows
unchanged, with the declared columns in declared order."""

from __future__ import annotations

LOAD_DELIVERIES_SQL = """
SELECT match_id, match_no, season, venue, innings, ball_seq, "over", batting_team, bowling_team,
       striker, non_striker, bowler, runs_of_bat, extras, wides, noballs, byes, legbyes, wicket_type,
       player_dismissed, final_or_needed_score, ball_time, received_at
FROM deliveries
"""

LOAD_BATTER_AVERAGES_SQL = """
SELECT Player, Average FROM batter_averages
"""

LOAD_VENUE_DETAILS_SQL = """
SELECT venue_name, pitch_surface_type, pitch_characteristics, typical_score_range,
       second_innings_behavior, weather_conditions, thriving_bowler_type
FROM venue_details
"""

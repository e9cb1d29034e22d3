"""lengthball: bowler impact ratings from ball-by-ball cricket data, on Spark.

The package is a set of DataFrame -> DataFrame jobs. ``sources`` reads and
publishes tables, ``functions`` holds column expressions, ``operators`` holds
reusable table operators (lookups, running sums, standardisation, latest
version), ``plans`` holds the rating, report, audit and model jobs, and
``streaming`` keeps the same tables current from a live feed.
"""

from lengthball.config import Rules, DEFAULT_RULES

__all__ = ["Rules", "DEFAULT_RULES"]

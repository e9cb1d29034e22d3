"""The rating, report, audit and model jobs."""

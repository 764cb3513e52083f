"""reelhouse: a Spark-native review-analytics warehouse.

Turns raw movie reviews and their XML activity logs into a star schema
(five dimensions and one fact), plus the daily staging jobs, quality
reports, incremental merges, streaming loaders and analytics built on it.
Everything is expressed with the DataFrame API so Catalyst plans the work.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

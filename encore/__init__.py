"""encore: a music-streaming star schema on Spark.

Turns a song catalogue and app activity logs into a song-play fact table with
user, song, artist and time dimensions, in two profiles: a Parquet *lake* and a
typed *warehouse* in the Spark catalog.  Around the star it offers typed JSON
staging with a quarantine for bad lines, data-quality checks, incremental and
streaming ingestion, and listening reports.  Everything runs as DataFrame
plans on built-in Spark operators.
"""

__version__ = "0.1.0"

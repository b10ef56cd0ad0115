"""sluice: batch and streaming data-engineering jobs on Spark DataFrames.

The package covers retail invoice analytics, weather API ingestion, daily
sales profiling, declarative data-quality checks, a play-event stream with
windowed top-N rankings, and a species classifier that is saved only when
it is accurate enough.  Every job is a DataFrame plan: Catalyst and AQE
choose the physical strategy, and no Python UDF sits on a hot path.

Layout:
    sources/    readers and writers (CSV, landed JSON responses, message topics)
    functions/  column expressions (number parsing, JSON decoding, event time)
    operators/  reusable DataFrame operators (profiling, quality, ranking, ...)
    plans/      the jobs of each domain, as functions of (spark, data_dir)
    streaming/  Structured Streaming counts, feeds and the live leaderboard
"""

__version__ = "0.1.0"

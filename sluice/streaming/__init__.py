"""Structured Streaming jobs over the play-message topic.

* counts:      running play counts per 5-minute window (event or arrival time)
* feeds:       micro-batch callbacks that skip empty batches, and an
               idempotent per-batch table writer
* leaderboard: the true top three songs per window and region, kept in a
               durable table and correct after restarts
* jobs:        the jobs as functions of (spark, data_dir)
"""

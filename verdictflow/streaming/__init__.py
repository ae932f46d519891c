"""Structured Streaming jobs.

Each job has two entry points: a class or function that builds a :class:`~.job.StreamJob` on any
live topic, and a ``(spark, data_dir)`` function that replays an archived topic through it in log
order and returns the final result. Late data is dropped only when explicitly configured.
"""

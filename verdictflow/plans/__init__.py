"""Batch jobs.

Each job takes ``(spark, data_dir)``, reads the archive in that folder and returns its result. Jobs
that write output also take ``output_dir``, which must be empty and defaults to a new shared folder.
"""

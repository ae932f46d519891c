"""Reports, threat hunting queries and models built on the enrichment pipeline's records.

Each analysis is a DataFrame transformation, followed by the ``(spark, data_dir)`` job that runs it
on an archive. Unless a docstring says otherwise, domains are matched exactly and resent messages
are not deduplicated.
"""

"""The reports and jobs, each a function ``(spark, data_dir, ...) -> DataFrame``.

``actions`` (typing, loading, filters, audits), ``categories``, ``pages``,
``areas``, ``users``, ``ads`` (batch forms of the ad jobs) and ``reports``
(jobs that publish tables). ``sql`` holds reference SQL for many of them.
"""

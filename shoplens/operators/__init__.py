"""Reusable DataFrame -> DataFrame building blocks.

``dedupe`` (exact copies), ``ranking`` (global and per-group top-n),
``sessions`` (session order in time buckets), ``joins`` (checked broadcasts),
``shares`` (leading-city remark), ``gate`` (fraud gate, batch form),
``funnel`` (ordered page funnels) and ``pagerank``.
"""

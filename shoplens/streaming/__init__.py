"""Structured Streaming jobs: the ad-click gate, ban set, running totals and
top ads (``ads``), their per-key state functions (``state``) and sliding
window views (``windows``)."""

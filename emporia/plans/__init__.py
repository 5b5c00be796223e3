"""Runnable queries: functions of (spark, data_dir) over the raw tables."""

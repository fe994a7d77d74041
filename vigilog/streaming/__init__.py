"""Structured Streaming jobs over log records that arrive as Parquet files in a landing directory.

Records can arrive months late and none may be dropped, so no job sets a watermark. Spark's state
store therefore holds only state bounded by the date range; all other state lives in output tables.
"""

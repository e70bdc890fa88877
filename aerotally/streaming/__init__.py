"""Structured Streaming jobs that incrementally update stored tables.

Each ``start_*`` function starts a query on any streaming DataFrame. Each ``stream_*`` job runs that
query over the data currently available in a source and returns the stored result. No watermarks
are used, because rows can arrive months late and must still be processed.
"""

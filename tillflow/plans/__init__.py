"""Batch reports over the serving tables, the lake and the archived topics."""

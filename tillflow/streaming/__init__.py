"""Structured Streaming jobs.

Each job has two entry points. ``start_...(runtime)`` starts it on the runtime's message bus and
store. The other takes ``(spark, data_dir, work_dir)``, runs the same stream over the archived
topics in ``data_dir`` until they are fully consumed, and returns the output.
"""

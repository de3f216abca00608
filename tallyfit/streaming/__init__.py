"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a folder, and returns a configured ``DataStreamWriter``.
The caller sets the trigger and starts the query with :func:`tallyfit.streaming.runtime.start`.
"""

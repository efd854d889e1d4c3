"""Structured Streaming queries that keep tables and models up to date.

Each entry point starts and returns a query, which resumes from its checkpoint location on restart.
With a trigger interval, such as ``"1 minute"``, the query runs until stopped; without one, it
processes all available data and terminates.

None of the queries uses a watermark. Client clocks can be years ahead, and a single future-dated
event would advance the watermark past all subsequent valid events.
"""

"""Structured Streaming variants of the batch jobs: files arrive in a landing folder and are
processed exactly once, with progress kept in a checkpoint so a stopped job resumes where it left.

Sinks are Spark's file sink, whose commit log makes every micro-batch appear exactly
once even when a batch is retried after a failure. Outputs that must be split (clean
and quarantined rows, accepted and rejected sales) are written by one query into one
table partitioned by outcome, so both sides always commit together.
"""

from strata.streaming.sources import file_stream

__all__ = ["file_stream"]

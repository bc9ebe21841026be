"""Structured Streaming versions of the jobs.

Every job reads its inputs as streams, keeps state in the checkpoint folder
it is given, and writes to sinks that stay correct when a micro-batch is
replayed after a failure or a restart.
"""

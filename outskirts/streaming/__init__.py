"""Streaming jobs that incrementally update output tables as files arrive in an inbox directory.

By default a job processes the available files and returns its output table, which suits scheduled runs; with
``poll_seconds`` it runs continuously. Checkpoints are stored in the output directory, so a restarted job
resumes without losing or duplicating rows. Late data is always included, so there are no watermarks
and the state holds one entry per key.
"""

"""Structured Streaming jobs that keep audit tables current as exports arrive.

Each job reads a landing folder of export files as a file stream and keeps
its result in a table under a path the caller names.  Progress is recorded in a
checkpoint folder, so a stopped job restarts where it left off, and a batch that is
repeated after a failure neither loses nor repeats rows.
"""

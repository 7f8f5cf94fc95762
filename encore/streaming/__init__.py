"""Structured Streaming jobs over arriving log files.

Each job reads a folder of JSON log records with an explicit schema, keeps its
progress in a checkpoint folder and writes to its own output folder.  Run with
``trigger(availableNow=True)`` on a schedule, or continuously; stopping and
starting again from the same checkpoint neither loses nor repeats a file.
"""

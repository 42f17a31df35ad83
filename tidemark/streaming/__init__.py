"""Incremental pipelines on Structured Streaming.

Each job reads a landing folder as a file stream. The stream's checkpoint says
which files were taken; a log of landed rows, or a state of maxima, makes taking
one twice harmless.
"""

"""Continuous jobs on Structured Streaming.

Every job writes its micro-batches to tables in which each batch counts once,
also after a crash (:mod:`loanscope.streaming.tables`); the checkpoint folder keeps source
progress and operator state, so a restart resumes without losing or
repeating input. Readers of the outputs take the current row of each key.
"""

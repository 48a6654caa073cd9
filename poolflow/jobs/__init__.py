"""Batch jobs that compose operators, write their outputs and report metrics.

Each job chooses its own output names within the given directory. A rerun overwrites only those
outputs, so every job can safely be retried after a failure.
"""

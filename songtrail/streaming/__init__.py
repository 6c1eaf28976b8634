"""Incremental jobs on Structured Streaming file sources.

All run with ``foreachBatch``: each micro-batch recomputes the whole
(dt, sub) folders or days it touched from everything seen so far, so late
rows replace earlier results and a replayed batch gives the same outcome.
Progress lives in the query's checkpoint.
"""

"""Continuous and resumable forms of the analysis.

Streaming queries use ``foreachBatch``: each micro-batch is processed with
ordinary DataFrame operators and its output is written under a folder named
by the batch id, replacing whatever a failed attempt of the same batch left.
Spark's checkpoint records which input was consumed, so a restart neither
loses nor repeats a batch.
"""

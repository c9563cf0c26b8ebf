"""Structured Streaming jobs over the landing zone.

Corrections may arrive at any age, so no job uses a watermark or keeps
unbounded streaming state.  Every job runs ``foreachBatch``: each
micro-batch writes only below a folder named by its batch id (overwriting
it), and reads earlier output only from lower batch ids.  A batch that is
replayed after a failure therefore rewrites exactly what it wrote before,
and the checkpoint makes a restart resume without loss or repeats.
"""

"""Structured Streaming loaders that keep keyed and cell tables current and survive restarts.

Every loader commits once per micro-batch through ``foreachBatch``: the new table contents go
to a fresh version folder whose name carries the micro-batch id, and one ALTER TABLE switches
the table to it. After a restart Spark may replay the last micro-batch; a loader sees from the
table's current version that the batch is already committed and skips it, so nothing is
applied twice, and the checkpoint makes the query resume after the last committed batch.
"""

"""Structured Streaming jobs over the lending feeds.

Feeds are folders of Parquet files read with ``readStream``; each record
carries its arrival position (file, row). Sinks use ``foreachBatch`` and write
one committed version per micro-batch, keyed by the batch id, so a batch
replayed after a restart is recognised and not written twice.
"""

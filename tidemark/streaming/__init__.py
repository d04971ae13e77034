"""Structured Streaming versions of the incremental jobs.

Sources are file streams; results go to tables that are updated per
micro-batch and survive restarts through checkpoints. Nothing here sets a
watermark: the jobs promise that late rows still count, so their state is
bounded by the number of keys (positions, products, messages, customers,
hours, distinct readings). For large state use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).
"""

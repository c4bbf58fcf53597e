"""Structured Streaming jobs: cleaning, rule counts, monthly revenue and extract ingestion.

Each job reads a stream, keeps what it must remember in Spark's state store
(checkpointed with the query's progress), and writes every micro-batch with
``foreachBatch`` into a folder named by the batch id.  A batch replayed after
a restart overwrites its own folder, so output is written exactly once.
"""

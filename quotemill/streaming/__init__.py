"""Structured Streaming jobs that incrementally update warehouse tables.

Ticks can arrive weeks late and must not be dropped, so no job uses a watermark. Without one,
Spark's state store would grow unbounded, so state is stored in tables instead and each micro-batch
reads only the partitions it affects.

Each job returns a `DataStreamWriter`; choose a trigger and call `start()`. Checkpoints are stored
in the warehouse and every write is idempotent, so a job can safely stop or fail at any point.
"""

"""Structured Streaming jobs that incrementally update tables as files arrive.

Comments can arrive months late or be redelivered after any delay, and neither may affect the results,
so no job sets a watermark. State is therefore never evicted; it is stored off-heap in RocksDB and
consists of IDs and fingerprints rather than text.

Each job stores its checkpoint and table in one output directory. Restarting with the same directory
resumes from the checkpoint without losing or duplicating rows.
"""

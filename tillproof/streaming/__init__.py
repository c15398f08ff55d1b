"""Structured Streaming jobs.

Each job reads its inputs as file streams and stores its tables and progress under ``output_dir``. By
default it processes the available data and returns its result table. Rerun it with the same ``output_dir`` to
resume, or pass ``every_seconds`` to keep it running.

Rows can arrive arbitrarily late and must still be counted, so they cannot be dropped by a watermark. State that
grows with the input is therefore kept in tables partitioned by day or terminal rather than in the state store.
Each micro-batch is read once, writes its results under its batch ID and rebuilds only the affected partitions.
Replaying a batch is idempotent.
"""

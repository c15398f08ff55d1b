"""Output sinks. Writes are idempotent and can be retried after an interruption without losing or duplicating rows."""

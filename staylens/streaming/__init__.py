"""Structured Streaming jobs over arriving reviews.

Reviews arrive as files in a folder; each trigger reads the next files in
arrival order.  Progress and aggregation state live in a checkpoint folder,
so a stopped job resumes where it left off.  Results are written per
micro-batch with ``foreachBatch`` into a folder named after the batch id and
replaced if that batch is replayed, which makes every sink idempotent and
the whole pipeline exactly-once.
"""

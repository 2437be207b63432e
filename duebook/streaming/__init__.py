"""Structured Streaming jobs: continuous report loading and run serving.

Both read their input tables as file streams and do their work per
micro-batch in ``foreachBatch`` with a checkpoint, so a restart resumes from
the last committed batch.  Every write a batch makes is idempotent (registry
rows are deduplicated on read, files and runs count once their write is
complete), so a batch replayed after a failure leaves the same final state.
"""

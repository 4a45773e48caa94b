"""Structured Streaming jobs over the request queue and the delivery log.

Every job checkpoints its progress and writes each micro-batch into its own
``batch_id=N`` folder with overwrite, so a replayed micro-batch replaces its own
output instead of adding to it, and a restart from the checkpoint continues
where the last committed batch ended.
"""

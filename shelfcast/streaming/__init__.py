"""Tables that are incrementally updated from streams of store messages and uploads.

Corrections can arrive years late, so no watermark can finalize a key and a state store would grow
without bound. The saved tables hold the state instead: each micro-batch reads and updates only the
affected monthly partitions. Every update is idempotent, so batch replays after a restart, redelivered
messages and out-of-order arrivals all produce the same table.
"""

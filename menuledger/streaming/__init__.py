"""Streaming jobs that consume the live point-of-sale (POS) feed.

Order lines can arrive weeks late or carry timestamps from a reset clock, so any watermark would drop data. The jobs
therefore keep their state in stored tables rather than in executor memory, and each batch writes only its own rows
or partial aggregates. :mod:`menuledger.streaming.feed` runs a job and reconciles every file in the feed.
"""

"""Streaming jobs that incrementally update result tables as new files arrive.

Rows may arrive arbitrarily late, so there are no watermarks. Each micro-batch commits to a
``KeyedTable`` with its batch id as the version, which makes replays after a restart idempotent.
"""

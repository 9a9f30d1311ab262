"""Structured Streaming jobs that keep warehouse tables up to date.

The jobs do not use watermarks, because rows may arrive weeks late and must still be processed. All
writes are idempotent, so a job that stops or loses executors resumes from its checkpoint without
data loss or duplicates. The final tables do not depend on arrival order or batch boundaries.
"""

"""Structured Streaming jobs that incrementally update tables as files arrive.

None of these jobs use a watermark, because pages can arrive days late and must still be processed. Results are
independent of arrival order and micro-batch boundaries, and replaying a batch after a restart is idempotent.
"""

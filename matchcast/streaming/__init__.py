"""Tables maintained by Structured Streaming.

Late data is never dropped, so none of these tables uses a watermark. Each table writes a
micro-batch as a version identified by its batch ID, so replaying a batch after a restart is
idempotent.
"""

"""Structured Streaming jobs for the order change feed and incoming export files.

No job uses a watermark: a change may arrive days late and must still be processed exactly once.
"""

"""Structured Streaming jobs that keep report tables up to date as events arrive.

Events can arrive days late and none may be dropped, so no job uses a watermark. Most jobs
therefore keep their state in their own tables rather than in the executors' state store.
"""

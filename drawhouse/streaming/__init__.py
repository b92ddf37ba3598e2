"""Streaming jobs that incrementally update results from the stream of saves.

Saves can be duplicated or arrive years late, and none may be dropped, so no job sets a watermark.
On restart, Spark replays any unfinished batch from its checkpoint. Every sink is idempotent, so
applying a batch twice gives the same result.
"""

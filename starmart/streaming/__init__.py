"""Structured Streaming versions of the sale-line jobs.

Sources are read as file streams; progress and state live in a checkpoint
folder, so a restart after a stop resumes without losing or repeating lines.
"""

__all__ = [
]

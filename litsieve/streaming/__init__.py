"""Structured Streaming jobs that update tables incrementally as pages and deliveries arrive.

Deliveries can arrive weeks late and must still be processed, so no job uses a watermark. Each job persists its
state in its published tables rather than in a state store, which would grow without bound.
"""

from litsieve.streaming.corpus import stream_build, stream_update
from litsieve.streaming.monitors import (
    stream_alerts,
    stream_archive,
    stream_completion,
    stream_counts,
)

__all__ = [
    "stream_alerts",
    "stream_archive",
    "stream_build",
    "stream_completion",
    "stream_counts",
    "stream_update",
]

"""Length of a RIFF/WAVE recording from its header chunks (standard library only)."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F

# Ship this module's code with the tasks, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def wav_duration(data) -> tuple[float, str]:
    """(seconds, status). Seconds = audio bytes present in the 'data' chunk (its declared size, or
    fewer when the file ends early) / the 'fmt ' chunk's byte rate. Empty input is 'empty'; anything
    that is not RIFF/WAVE with both chunks and a positive byte rate is 'unreadable'. Chunk bodies are
    skipped by their declared sizes, and reading stops once both values are known.
    """
    if not data:
        return 0.0, "empty"
    data = memoryview(data)
    pos, byte_rate, audio_bytes = 12, None, None
    if len(data) < 12 or data[0:4] != b"RIFF" or data[8:12] != b"WAVE":
        return 0.0, "unreadable"
    while pos + 8 <= len(data) and (byte_rate is None or audio_bytes is None):
        chunk = data[pos:pos + 4]
        size = int.from_bytes(data[pos + 4:pos + 8], "little")
        body = pos + 8
        if chunk == b"fmt " and body + 12 <= len(data) and size >= 12:
            byte_rate = int.from_bytes(data[body + 8:body + 12], "little")
        elif chunk == b"data":
            audio_bytes = max(0, min(size, len(data) - body))
        pos = body + size + (size & 1)
    if byte_rate and audio_bytes is not None:
        return audio_bytes / byte_rate, "ok"
    return 0.0, "unreadable"


def _durations(content: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([wav_duration(b) for b in content], columns=["duration", "status"])


def wav_duration_udf(content) -> F.Column:
    """Arrow-batched column of (duration, status) from whole recordings."""
    return F.pandas_udf(_durations, "duration double, status string")(content)

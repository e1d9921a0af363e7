"""The pass over sorted clicks that leaves out retried messages."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

RETRY_OUTPUT = "kafka_partition int, kafka_offset long, arrival_ts timestamp, value string"
RETRY_COLUMNS = ["kafka_partition", "kafka_offset", "arrival_ts", "value"]


def retry_filter(window_s: int):
    """Function for ``mapInArrow`` dropping a message whose text equals one passed at most ``window_s`` seconds before.

    Its rows come text by text: first, if there is one, the record of the text passed last by earlier
    micro-batches (``passed``), then the new ones by arrival. Only one text and time are held at once, so
    neither many texts nor many repeats of one need memory. ``arrival_us`` is the arrival in epoch
    microseconds, so no time zone enters the comparison.
    """
    window_us = window_s * 1_000_000

    def drop_retries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text, last = None, None
        for batch in batches:
            passes = []
            for value, passed, t in zip(*(batch.column(c).to_pylist() for c in ("value", "passed", "arrival_us"))):
                due = value != text or t - last > window_us
                if due:
                    text, last = value, t
                passes.append(due and not passed)
            yield batch.filter(pa.array(passes, pa.bool_())).select(RETRY_COLUMNS)

    return drop_retries

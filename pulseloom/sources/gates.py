"""Validation applied to all points before they are written to a store.

A validator is called inside the write tasks with a batch of points. It may forward them, for example to the dashboard
database, or only inspect them. A rejection applies to the whole batch and doesn't have to identify the invalid point.
A validator may receive the same point more than once.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.times import epoch_ns
from pulseloom.signals import Signal

WriteValidator = Callable[[Signal, pa.RecordBatch], None]


class WriteRejectedError(Exception):
    """Raised when a validator rejects a batch."""


@dataclass(frozen=True)
class FrozenPeriodValidator:
    """Reject writes to points in the time range ``[start, end)``, for example during an audit."""

    start: datetime
    end: datetime

    def __call__(self, signal: Signal, points: pa.RecordBatch) -> None:
        timestamps_ns = points["ts_ns"].to_numpy()
        if (
            (timestamps_ns >= epoch_ns(self.start))
            & (timestamps_ns < epoch_ns(self.end))
        ).any():
            raise WriteRejectedError(f"the store refuses a write to {signal.table}")


def validate_write(
    points: DataFrame, signal: Signal, validator: WriteValidator
) -> None:
    """Run the validator on all points. Rejections are raised on the driver, as a failed task would just be retried."""

    def validate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            for batch in batches:
                validator(signal, batch)
        except WriteRejectedError as error:
            yield pa.record_batch([[str(error)]], ["refusal"])

    if (
        message := points.mapInArrow(validate_batches, "refusal string")
        .agg(F.max("refusal"))
        .first()[0]
    ) is not None:
        raise WriteRejectedError(message)

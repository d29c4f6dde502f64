"""Definitions of the three wearable signals: accelerometer, gyroscope and RR interval."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SENSOR = ("user_id", "device_address")
POINT_KEY = (*SENSOR, "ts_ns")


@dataclass(frozen=True)
class Signal:
    """A measurement type with its upload format and plausible value range.

    Each uploaded line contains a timestamp, then the numeric ``fields``, then the ``text_fields``.
    """

    name: str
    upload_type: str
    fields: tuple[str, ...]
    low: float
    high: float
    text_fields: tuple[str, ...] = ()
    values_required: bool = False

    @property
    def table(self) -> str:
        return f"{self.name}_points"

    @property
    def columns(self) -> tuple[str, ...]:
        return self.fields + self.text_fields

    def is_outlier(self, field: str) -> Column:
        """Check whether the field is strictly outside the plausible range. Evaluates to null for a null value."""
        return (F.col(field) < self.low) | (F.col(field) > self.high)

    def has_outlier(self) -> Column:
        """Check whether any numeric field of the point is an outlier."""
        any_outlier = F.lit(False)
        for field in self.fields:
            any_outlier |= self.is_outlier(field)
        return any_outlier

    def is_complete(self) -> Column:
        """Check whether all numeric fields of the point are non-null."""
        complete = F.lit(True)
        for field in self.fields:
            complete &= F.col(field).isNotNull()
        return complete


# Upload type names, field names and plausible ranges (g, degrees per second, milliseconds).
ACM = Signal(
    "acm", "MotionAccelerometer", ("x_acm", "y_acm", "z_acm"), -2, 2, ("sensibility",)
)
GYRO = Signal("gyro", "MotionGyroscope", ("x_gyro", "y_gyro", "z_gyro"), -500, 500)
RRI = Signal("rri", "RrInterval", ("rr_ms",), 300, 2000, values_required=True)

MOTION_SIGNALS = (ACM, GYRO)
SIGNALS = (ACM, GYRO, RRI)

Points = Mapping[Signal, DataFrame]

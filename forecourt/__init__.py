"""Customer segmentation and fuel-station profiling on Apache Spark."""

from forecourt.axes import AXES, COMMUTE, FULL, REGULAR, WEEKEND, Axis, LoyaltyForm
from forecourt.errors import InputError, ModelError, TrainingError
from forecourt.months import Month

__all__ = [
    "AXES",
    "COMMUTE",
    "FULL",
    "REGULAR",
    "WEEKEND",
    "Axis",
    "InputError",
    "LoyaltyForm",
    "ModelError",
    "Month",
    "TrainingError",
]

"""The four behavioural axes used to classify customers.

Each axis is a binary classification. Class 1 is the positive class (loyal, commuter, full-tank
or weekend customer) and class 0 covers all other customers.
"""

from dataclasses import dataclass
from enum import StrEnum

from forecourt.errors import InputError

CLASSES = (0, 1)


@dataclass(frozen=True)
class Axis:
    """Per-axis configuration that lets all axes share one code path.

    Attributes:
        features: Feature columns, in model input order.
        anchor: The feature that identifies class 1, which has the higher values.
        count_columns: Column names for a station's class 0 and class 1 counts.
        share_column: Column name for a station's class 1 share.
        median_column: Column name for the median of that share across all stations.
        counts_members: Whether shares count distinct members instead of rows.
    """

    name: str
    features: tuple[str, ...]
    anchor: str
    count_columns: tuple[str, str]
    share_column: str
    median_column: str
    counts_members: bool = False

    @property
    def label_column(self) -> str:
        return f"is_{self.name}"

    @property
    def probability_column(self) -> str:
        return f"p_{self.name}"

    @property
    def anchor_position(self) -> int:
        return self.features.index(self.anchor)


REGULAR = Axis(
    name="regular",
    features=("use_reg_cnt", "max_reg_use_cnt", "max_reg_use_rto"),
    anchor="max_reg_use_rto",
    count_columns=("regular_n", "regular_y"),
    share_column="regular_rto",
    median_column="regular_std_rto",
    counts_members=True,
)
COMMUTE = Axis(
    name="commute",
    features=("commute", "all_day", "commute_rto"),
    anchor="commute_rto",
    count_columns=("n_all_day", "n_commute"),
    share_column="commute_rto",
    median_column="commute_std_rto",
)
FULL = Axis(
    name="full",
    features=("avg_app_amt", "avg_oil_amt", "oil_prc_diff", "avg_oil_prc"),
    anchor="avg_oil_amt",
    count_columns=("n_chip", "n_full"),
    share_column="full_rto",
    median_column="full_std_rto",
)
WEEKEND = Axis(
    name="weekend",
    features=("weekday", "weekend", "holy_rto"),
    anchor="holy_rto",
    count_columns=("n_weekday", "n_weekend"),
    share_column="week_end_rto",
    median_column="weekend_std_rto",
)
AXES = (REGULAR, COMMUTE, FULL, WEEKEND)

# Axes whose features are computed from a single usage row, with no per-member aggregation.
ROW_AXES = (COMMUTE, FULL, WEEKEND)


class LoyaltyForm(StrEnum):
    """Denominator of the loyalty ratio. The numerator is visits to the member's main station."""

    MEMBER = "member"  # The member's total visits across all stations
    PAIR = "pair"  # The visits in the current member-station row


def get_axis_by_name(name: str) -> Axis:
    for axis in AXES:
        if axis.name == name:
            return axis
    raise InputError(
        f"unknown axis {name!r}; choose from {', '.join(a.name for a in AXES)}"
    )

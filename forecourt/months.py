"""Calendar months, used as job periods and model versions."""

import datetime
import re
from dataclasses import dataclass

from forecourt.errors import InputError

# The usage window covers a month and the five preceding months.
WINDOW_MONTHS = 6


@dataclass(frozen=True, order=True)
class Month:
    """A month stored as an ordinal so that arithmetic works across years. Formats as YYYYMM."""

    number: int

    @classmethod
    def parse(cls, text: str) -> "Month":
        if not isinstance(text, str) or not re.fullmatch(
            r"[1-9][0-9]{3}(0[1-9]|1[0-2])", text
        ):
            raise InputError(f"a month is written YYYYMM, such as 202011; got {text!r}")
        return cls(int(text[:4]) * 12 + int(text[4:]) - 1)

    def __str__(self) -> str:
        return f"{self.first_day:%Y%m}"

    def __add__(self, months: int) -> "Month":
        return Month(self.number + months)

    def __sub__(self, months: int) -> "Month":
        return Month(self.number - months)

    @property
    def first_day(self) -> datetime.date:
        year, month = divmod(self.number, 12)
        return datetime.date(year, month + 1, 1)

    @property
    def window(self) -> list["Month"]:
        """The months in the usage window ending with this month, oldest first."""
        return (self - (WINDOW_MONTHS - 1)).through(self)

    def through(self, last: "Month") -> list["Month"]:
        return [Month(number) for number in range(self.number, last.number + 1)]

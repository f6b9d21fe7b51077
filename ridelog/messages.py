"""Return codes and messages of the nine procedures."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from string import Formatter
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit

from ridelog.functions.dates import date_label
from ridelog.functions.guards import first_match
from ridelog.functions.text import as_argument
from ridelog.model import ID_WIDTH

OK = 0
CONSTRAINT_VIOLATION = -100

_PLACEHOLDER_FORMATTERS = {
    "rider_id": lambda name: col(name).cast("string"),
    "class_id": as_argument,
    "bike_id": as_argument,
    "session_date": date_label,
}


class Status(NamedTuple):
    """The return code and message of a single procedure call."""

    return_code: int
    message: str

    def columns(self) -> dict[str, Column]:
        """Return the status as literal columns for `withColumns`."""
        return {name: lit(value) for name, value in self._asdict().items()}


@dataclass(frozen=True)
class Procedure:
    """A procedure's name and its error message templates, keyed by return code."""

    name: str
    errors: Mapping[int, str]

    def _template(self, code: int) -> str:
        return (
            f"{self.name}:Error - {self.errors[code]}"
            if code < OK
            else f"{self.name}:OK"
        )

    def status(
        self, code: int = OK, class_id: str = "", rider_id: int | None = None
    ) -> Status:
        """Build the status of a single call from its return code and arguments."""
        padded_class_id = class_id[:ID_WIDTH].ljust(ID_WIDTH)
        return Status(
            code,
            self._template(code).format(class_id=padded_class_id, rider_id=rider_id),
        )

    def message(self) -> Column:
        """Build the message column from each row's `return_code` and argument columns.

        A null argument makes the whole message null.
        """
        code = col("return_code")
        error_cases = [
            (code == error_code, _render_template(self._template(error_code)))
            for error_code in self.errors
        ]
        return first_match(*error_cases, otherwise=self._template(OK)).alias("message")


def _render_template(template: str) -> Column:
    parts = []
    for text, placeholder, _, _ in Formatter().parse(template):
        parts.append(lit(text))
        if placeholder:
            parts.append(_PLACEHOLDER_FORMATTERS[placeholder](placeholder))
    return concat(*parts)


# Procedure names and error messages. Callers match on the exact text, including grammar mistakes.
POPULATE_CLASS = Procedure(
    "SPPopulateClass", {CONSTRAINT_VIOLATION: "Constraint [PK_Class_ClassID] violated"}
)
POPULATE_BIKES = Procedure("SPPopulateBikes", {-1: "BikeID already exists"})
ADD_RIDER = Procedure(
    "SPAddRider",
    {
        -1: "Name can't be NULL",
        -2: "ClassID [{class_id}] does not exists",
        CONSTRAINT_VIOLATION: "Constraint [CHK_Riders_Name] violated",
    },
)
REMOVE_RIDER = Procedure(
    "SPRemoveRider",
    {
        -1: "RiderID can't be NULL",
        -2: "RiderID [{rider_id}] does not exists",
        -3: "RiderID [{rider_id}] exists in Sessions",
        CONSTRAINT_VIOLATION: "Constraint [FK_Sessions_Riders] violated",
    },
)
ADD_SESSION = Procedure(
    "SPAddSession",
    {
        -1: "RiderID can't be NULL",
        -2: "BikeID can't be NULL",
        -3: "SessionDate [{session_date}] is too early",
        -4: "RiderID [{rider_id}] does not exists",
        -5: "BikeID [{bike_id}] does not exists",
        -6: "Session already exists",
        CONSTRAINT_VIOLATION: "Constraint [NN_Sessions_SessionDate] violated",
    },
)
UPDATE_SESSION = Procedure(
    "SPUpdateSession",
    {
        -1: "RiderID can't be NULL",
        -2: "BikeID can't be NULL",
        -3: "SessionDate can't be NULL",
        -4: "Session doesn't exist",
        -5: "Input Laps is less than existing",
        CONSTRAINT_VIOLATION: "Constraint [CHK_Sessions_Laps] violated",
    },
)
REMOVE_CLASS = Procedure(
    "SPRemoveClass", {-1: "ClassID can't be NULL", -2: "ClassID doesn't exists"}
)
CLASS_INFO = Procedure("SPClassInfo", {-1: "ClassID can't be NULL"})
CLASS_SUMMARY = Procedure(
    "SPClassSummary",
    {
        -1: "ClassID [{class_id}] does not exists",
        -2: "RiderID [{rider_id}] does not exists",
    },
)

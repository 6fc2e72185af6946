"""The range of business dates covered by the source data."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from fleetmart.errors import InputError, ParameterError
from fleetmart.functions.times import start_of_business_day
from fleetmart.sources.csv_folder import find_manifest, read_manifest


@dataclass(frozen=True)
class Period:
    """A period of whole months from the business date `start`. Its properties return SQL expressions."""

    start: date = date(2024, 1, 1)
    months: int = 12

    def __post_init__(self):
        if type(self.months) is not int or self.months < 1:
            raise ParameterError(
                f"a period lasts a positive number of months, not {self.months!r}"
            )

    @property
    def end_day(self) -> str:
        """The exclusive end date of the period."""
        return f"add_months(DATE '{self.start}', {self.months})"

    @property
    def starts_at(self) -> str:
        return start_of_business_day(f"DATE '{self.start}'")

    @property
    def ends_at(self) -> str:
        return start_of_business_day(self.end_day)


def observed_period(spark: SparkSession, folder: str) -> Period:
    """Read the period from the manifest's `start_date` and `months`, defaulting to calendar year 2024.

    Values under `parameters` take precedence over top-level ones.
    """
    if find_manifest(spark, folder) is None:
        return Period()
    manifest = read_manifest(spark, folder)
    if isinstance(manifest.get("parameters"), dict):
        manifest |= manifest["parameters"]
    try:
        start = (
            date.fromisoformat(manifest["start_date"])
            if "start_date" in manifest
            else Period.start
        )
        return Period(start, manifest.get("months", Period.months))
    except (TypeError, ValueError) as error:
        raise InputError(
            f"the manifest of {folder} states no usable period: {error}"
        ) from error

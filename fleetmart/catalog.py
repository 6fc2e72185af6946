"""Registry of report functions by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetmart.analysis import queries as analysis
from fleetmart.exports import queries as exports
from fleetmart.hypotheses import queries as hypotheses
from fleetmart.marts import queries as marts
from fleetmart.quality import queries as quality

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (marts, analysis, quality, exports, hypotheses)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

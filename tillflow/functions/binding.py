"""Let-binding for reusing a value within a single column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used in a loop or branch."""
    return F.transform(F.array(value), func)[0]

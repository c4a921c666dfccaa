"""Statistics for small array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, shiftright, sort_array


def array_median(values: Column) -> Column:
    """Return the median of an array, or null if it is empty. The array must not contain nulls."""
    sorted_values = sort_array(values)
    size = F.size(values)
    lower = get(sorted_values, shiftright(size - 1, 1))
    upper = get(sorted_values, shiftright(size, 1))
    return (lower.cast("double") + upper) / 2

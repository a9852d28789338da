"""Convert row-level validation checks into one row per failure."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_remove, explode, when


def explode_problems(checks: Mapping[str, Column]) -> Column:
    """Generate one row per true failure condition, with the check's name in ``problem``."""
    problems = array(
        *(when(failed, name).otherwise("") for name, failed in checks.items())
    )
    return explode(array_remove(problems, "")).alias("problem")

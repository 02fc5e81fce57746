"""Train/holdout split for model evaluation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOLDOUT_MODULUS = 5


def is_held_out(id_column: str) -> Column:
    """Return whether the row's label is held out from training. The row still gets a prediction."""
    return F.col(id_column) % _HOLDOUT_MODULUS == 0

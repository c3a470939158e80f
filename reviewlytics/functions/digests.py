"""Fixed-size hash digests of column values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_columns(*column_names: str) -> Column:
    """Return a null-safe SHA-256 of the columns; hashes match exactly when the values do."""
    values = F.array(*(F.col(name).cast("string") for name in column_names))
    return F.unhex(F.sha2(F.to_json(values), 256))

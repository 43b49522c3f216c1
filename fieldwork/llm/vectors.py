"""What the operators on embeddings share: usable vectors, and matrices of a batch."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id, vector`` (doubles) of each row whose vector has only finite entries.

    Rows without a vector, with an empty one, or with a null, NaN or infinite
    entry are left out. So are vectors of another length than most have.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda e: F.coalesce(F.abs(e) < float("inf"), F.lit(False)))
    rows = table.select("vec_id", vector.alias("vector")).where(finite & (F.size(vector) > 0))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(F.size("vector") == (length["n"] if length else 0))


def matrix(column: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """The lists of a column, all of one length, as the rows of a matrix."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)

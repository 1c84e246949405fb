"""Documents as rows of a table, whatever their ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.config import written


def in_order(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_order``, a distinct number per row that rises with doc_id.

    This is doc_id itself where it is unique.  Otherwise rows that share a
    doc_id follow each other by text, NULL ids come last, and the numbers are
    written down so that every later step sees the same ones.
    """
    doc_id = F.col("doc_id").cast("long")
    if docs.groupBy(doc_id.alias("id")).count().where("count > 1 OR id IS NULL").isEmpty():
        return docs.withColumn("_order", doc_id)
    by = [doc_id.isNull(), doc_id, F.col("text")]
    return written(docs.repartitionByRange(*by).sortWithinPartitions(*by)
                   .withColumn("_order", F.monotonically_increasing_id()), "in-order")


def hash_bound(rows: int, wanted: int) -> int:
    """A bound that the xxhash64 of about twice ``wanted`` of ``rows`` distinct ids stays under.

    Filtering by it before the smallest hashes are ranked keeps the ranking
    small, however many tasks the rows come from.
    """
    return int(min(1.0, 2 * wanted / max(1, rows)) * 2**64) - 2**63 - 1

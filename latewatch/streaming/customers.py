"""Look up the customers for a batch of orders without a full table scan."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame

from latewatch.session import estimate_input_bytes
from latewatch.sources import files, store
from latewatch.sources.store import StoredTable


class CustomerIndex:
    """A copy of the customers table indexed by `customer_id`, rebuilt on initialization if the source has changed.

    A table small enough to fit in one bucket is read directly from the source.
    """

    def __init__(self, customers: DataFrame, folder: str):
        self.customers = customers
        self.copy = None
        if estimate_input_bytes(customers) > store.PART_BYTES:
            self.copy = StoredTable(
                customers.sparkSession, folder, indexed_by="customer_id"
            )
            fingerprint = _compute_fingerprint(customers)
            if fingerprint is None or self.copy.note("origin") != fingerprint:
                self.copy.write(customers, origin=fingerprint)

    def covering(self, orders_df: DataFrame) -> DataFrame:
        """Return the customers referenced by the orders, or all customers if there is no index."""
        return (
            self.customers
            if self.copy is None
            else self.copy.read(only=orders_df.select("customer_id").distinct())
        )


def _compute_fingerprint(df: DataFrame) -> str | None:
    """Hash the plan, input paths, input size and last file's modification time; None if there are no input files."""
    if not (paths := sorted(df.inputFiles())):
        return None
    fs, hadoop_path = files.resolve_hadoop_path(df.sparkSession, paths[-1])
    plan = df._jdf.queryExecution().analyzed().canonicalized().toString()
    hash_inputs = (
        paths,
        plan,
        estimate_input_bytes(df),
        fs.getFileStatus(hadoop_path).getModificationTime(),
    )
    return hashlib.sha256(repr(hash_inputs).encode()).hexdigest()

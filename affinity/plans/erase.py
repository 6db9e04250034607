"""Remove customers from a store, as a privacy request demands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.plans.labelled import carried_over
from affinity.plans.reach import MONTHLY_REACH
from affinity.plans.store import TableStore


def _without(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` without these customers: a rental stays and loses its customer, any other row goes."""
    if "inventory_id" not in rows.columns:
        return rows.join(ids, "customer_id", "left_anti").select(rows.columns)
    marked = rows.join(ids.withColumn("_erased", F.lit(True)), "customer_id", "left")
    return marked.withColumn("customer_id", F.when(F.col("_erased").isNull(), F.col("customer_id"))).select(rows.columns)


def erase_customers(store: TableStore, customers: DataFrame) -> list[str]:
    """Remove the customers of ``customers(customer_id)`` from every table of the store and from older versions.

    Rentals stay and still count, without a customer.  The customer table loses the rows
    too, so no later refresh brings a customer back.  Ids may repeat, be NULL or be unknown.
    All tables change in one new version; a run after a stop midway completes the work.

    Input files outside the store are never touched, and of the store's own folders only
    those that this store object wrote are removed.  Returned are the folders in the store
    that are no longer in use but were written by others: they may still hold the
    customers, and whoever owns the store has to remove them.
    """
    ids = customers.select("customer_id").where("customer_id is not null").distinct()
    before, changed = store.latest(), {}
    for table in before.tables:
        rows = store.read(table, before)
        if "customer_id" in rows.columns and not rows.join(ids, "customer_id", "left_semi").isEmpty():
            changed[table] = _without(rows, ids)
    if changed:
        # Reach summaries hold hashed ids and are made anew by their next update.
        after = store.staged(before, replace=changed, drop=[MONTHLY_REACH])
        after.meta |= carried_over(store, before, after)
        store.publish(after)
    store.remove_versions_before(store.latest().number)
    return store.remove_unused()

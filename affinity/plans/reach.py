"""Store the monthly summaries of customers, and add appended rentals to them."""

from __future__ import annotations

from affinity.operators.reach import monthly_summaries
from affinity.plans.build import inputs_from_store
from affinity.plans.store import TableStore, Version

MONTHLY_REACH = "monthly_reach"


def update_monthly_reach(store: TableStore) -> Version:
    """Summarise the rentals that no stored summary holds yet.

    A rental folder is summarised once.  Where folders that were summarised are no
    longer part of the rental table, all summaries are made anew.
    """
    version = store.latest()
    rentals, known = version.tables["rental"], version.meta.get("reach_from", [])
    again = MONTHLY_REACH not in version.tables or not set(known) <= set(rentals)
    added = rentals if again else [path for path in rentals if path not in known]
    if not added:
        return version
    inputs = inputs_from_store(store, version)
    summaries = monthly_summaries(inputs.with_rental(store.spark.read.schema(inputs.rental.schema).parquet(*added)))
    path = store.write(MONTHLY_REACH, summaries)
    change = {"replace": {MONTHLY_REACH: path}} if again else {"append": {MONTHLY_REACH: path}}
    return store.commit(**change, meta={"reach_from": rentals})

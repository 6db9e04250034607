"""Upkeep of a store that has taken many appends."""

from __future__ import annotations

from affinity.plans.append import APPENDED
from affinity.plans.labelled import LABELLED, merged_rentals
from affinity.plans.store import TableStore, Version


def compact_rental_store(store: TableStore) -> Version:
    """Merge the rental table's small pieces into fewer, larger files and remove superseded versions.

    No row changes, and loads made before stay known.  The merged tables become a
    new version once they are written whole.  The version that was newest until
    then stays for its readers and goes with the next run; older ones go now.
    """
    before = store.latest()
    pieces = [name for name in ("rental", APPENDED, LABELLED) if len(before.tables.get(name, [])) > 1]
    version = before
    if pieces:
        merged = {name: store.write(name, store.read(name, before).hint("rebalance")) for name in pieces}
        version = store.commit(replace=merged, meta=merged_rentals(store, before, merged["rental"]) if "rental" in merged else None)
    store.remove_versions_before(before.number)
    return version

"""Keep the labelled rentals and the favourites current by their changes.

While the customers, copies, films and categories stay as they are, new rentals add
labelled rows and touch no old ones.  So a refresh labels only the rentals that are not
labelled yet, adds their counts per customer and label to the stored ones, and writes
the favourites of those customers alone.  Where another table has changed, or rentals
that were labelled before are gone or rewritten, everything is built anew.

The manifest records what the stored tables were built from.  Folders that the store
wrote never change; of others, size, number of files and time of change are compared.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from affinity.operators.labelling import customer_rental_categories
from affinity.operators.preference import favourites
from affinity.plans import fs
from affinity.plans.build import inputs_from_store
from affinity.plans.store import TableStore, Version
from affinity.schemas import INPUT_SCHEMAS

LABELLED, PREFERRED, LABEL_COUNTS = "customer_rental_categories", "preferred_category", "customer_label_counts"
DIMENSIONS = ("patron", "inventory", "film", "film_category", "category")
#: Folders of counts and favourites are merged when there are so many.
MOST_PIECES = 16


def _states(store: TableStore, paths: list[str]) -> list[str]:
    own = f"{store.root}/data/"
    return [path if path.startswith(own) else f"{path} {fs.state(store.spark, path)}" for path in paths]


def refresh_labelled(store: TableStore, version: Version, appended: str | None = None) -> dict:
    """Write what brings both tables up to date with ``version`` and the rentals at ``appended``.

    Returns the changes for :meth:`TableStore.commit`; the caller adds ``appended`` itself.
    """
    paths = [*version.tables["rental"], *([appended] if appended else [])]
    dimensions = {name: _states(store, version.tables[name]) for name in DIMENSIONS}
    rentals, known = _states(store, paths), version.meta.get("labelled_from")
    meta = {"labelled_from": {"dimensions": dimensions, "rentals": rentals}}
    done = len(known["rentals"]) if known else 0
    stored = all(name in version.tables for name in (LABELLED, PREFERRED, LABEL_COUNTS))
    if stored and known and known["dimensions"] == dimensions and rentals[:done] == known["rentals"]:
        return _added(store, version, paths[done:]) | {"meta": meta}
    return _rebuilt(store, version, paths) | {"meta": meta}


def _write_labelled(store: TableStore, version: Version, rentals: list[str]) -> tuple[str, str]:
    """Label the rentals at ``rentals``; returns the folders of the labelled rows and of their counts."""
    rows = store.spark.read.schema(INPUT_SCHEMAS["rental"]).parquet(*rentals) if rentals else store.read("rental", version).limit(0)
    labelled = store.write(LABELLED, customer_rental_categories(inputs_from_store(store, version).with_rental(rows)))
    counts = store.read_path(labelled).groupBy("customer_id", "name").agg(F.count("*").alias("rentals"))
    return labelled, store.write(LABEL_COUNTS, counts)


def _rebuilt(store: TableStore, version: Version, rentals: list[str]) -> dict:
    labelled, counts = _write_labelled(store, version, rentals)
    preferred = store.write(PREFERRED, favourites(store.read_path(counts)))
    return {"replace": {LABELLED: labelled, LABEL_COUNTS: counts, PREFERRED: preferred}}


def _added(store: TableStore, version: Version, rentals: list[str]) -> dict:
    labelled, counts = _write_labelled(store, version, rentals)
    added = store.read_path(counts)
    summed = store.read(LABEL_COUNTS, version).unionByName(added).groupBy("customer_id", "name").agg(F.sum("rentals").alias("rentals"))
    customers = added.select("customer_id").distinct()
    preferred = store.write(PREFERRED, favourites(summed.join(customers, "customer_id", "left_semi")))
    changes = {"append": {LABELLED: labelled}, "replace": {}, "update": {PREFERRED: ("customer_id", preferred)}}
    if len(version.tables[LABEL_COUNTS]) < MOST_PIECES:
        changes["append"][LABEL_COUNTS] = counts
    else:
        changes["replace"][LABEL_COUNTS] = store.write(LABEL_COUNTS, summed)
    if len(version.tables[PREFERRED]) >= MOST_PIECES:
        merged = store.read(PREFERRED, store.staged(version, update=changes.pop("update")))
        changes["replace"][PREFERRED] = store.write(PREFERRED, merged)
    return changes


def merged_rentals(store: TableStore, version: Version, path: str) -> dict:
    """The manifest's record once the rentals of ``version`` have been rewritten to ``path`` without a change."""
    known = version.meta.get("labelled_from")
    if not known or known["rentals"] != _states(store, version.tables["rental"]):
        return {}
    return {"labelled_from": known | {"rentals": _states(store, [path])}}


def carried_over(store: TableStore, before: Version, after: Version) -> dict:
    """The manifest's record once ``after`` has changed the inputs of ``before`` and the tables made from them alike."""
    sources = [
        {"dimensions": {name: _states(store, version.tables[name]) for name in DIMENSIONS}, "rentals": _states(store, version.tables["rental"])}
        for version in (before, after)
        if set(DIMENSIONS) <= set(version.tables)
    ]
    return {"labelled_from": sources[1]} if sources and before.meta.get("labelled_from") == sources[0] else {}

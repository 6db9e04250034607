"""Label rentals with their customer and film category.

A rental is labelled by five inner equi-joins: customer (``patron``), copy
(``inventory``), film, film-category bridge and category.  Rows whose id is
NULL or matches nothing drop out, and a film with several bridge rows yields
one row per bridge row, so the result is a bag that is never deduplicated.

Plan shape.  The joins that only involve dimensions are done first
(:func:`copy_labels`: copy -> film -> bridge -> category), so the large
rental table meets a single lookup keyed by ``inventory_id``.  ``film`` adds
no column, so it is a left-semi join: it still filters copies of unknown
films.  ``category`` is tiny and is broadcast by the planner's size check.
Aggregating reports join the customer dimension *after* aggregation, at
customer grain, which is equivalent because ``patron.customer_id`` is unique.
Totals over all customers need no such rows and start from :func:`known_facts`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.sources.inputs import Inputs

CONTACT_COLUMNS = ["customer_id", "first_name", "last_name", "email", "active"]


def copy_labels(inputs: Inputs, with_category_id: bool = False) -> DataFrame:
    """One row per (copy, bridge row) whose film exists and whose category exists.

    Columns ``inventory_id, film_id, name`` (plus ``category_id`` on request).
    """
    films = inputs.film.select("film_id")
    bridge = inputs.film_category.select("film_id", "category_id")
    category = inputs.category.select("category_id", "name")
    copies = inputs.inventory.select("inventory_id", "film_id")
    labelled = (
        copies.join(films, "film_id", "left_semi")
        .join(bridge, "film_id")
        .join(category, "category_id")
    )
    cols = ["inventory_id", "film_id", "name"] + (["category_id"] if with_category_id else [])
    return labelled.select(*cols)


def labelled_facts(inputs: Inputs, rental_columns: tuple[str, ...] = ()) -> DataFrame:
    """Rentals joined to their copy's category labels, without the customer join.

    Columns ``customer_id, inventory_id, film_id, name`` plus ``rental_columns``.
    Customers are not yet checked against ``patron``; callers that aggregate
    do that at customer grain with :func:`keep_known_customers`.
    """
    wanted = ["customer_id", "inventory_id"] + [c for c in rental_columns if c not in ("customer_id", "inventory_id")]
    facts = inputs.rental.select(*wanted).where(F.col("customer_id").isNotNull())
    return facts.join(copy_labels(inputs), "inventory_id")


def keep_known_customers(df: DataFrame, inputs: Inputs) -> DataFrame:
    """Rows of ``df`` whose ``customer_id`` is a patron.

    An inner join with the patron ids (unique in ``patron``), not a semi
    join: Catalyst pushes semi joins below aggregates, which would join the
    full rental table instead of the aggregated rows; an inner join stays
    where it is written, after the aggregation.
    """
    return df.join(inputs.patron.select("customer_id"), "customer_id")


def known_facts(inputs: Inputs, rental_columns: tuple[str, ...] = ()) -> DataFrame:
    """The labelled rentals without their customer, for totals that need no row per customer.

    Columns ``inventory_id, film_id, name`` plus ``rental_columns``.  Patrons and copies are
    hashed and the rentals stream past them, so a task neither sorts nor groups its rentals,
    however many of them one house account holds.
    """
    patrons = inputs.patron.select("customer_id").hint("shuffle_hash")
    wanted = ["inventory_id"] + [c for c in rental_columns if c != "inventory_id"]
    known = inputs.rental.join(patrons, "customer_id").select(*wanted)
    return known.join(copy_labels(inputs).hint("shuffle_hash"), "inventory_id")


def customer_rental_categories(inputs: Inputs, extra: tuple[str, ...] = ()) -> DataFrame:
    """The labelled rentals: one row per rental x bridge row that survives all five joins.

    Columns ``customer_id, first_name, last_name, email, name, active`` then ``extra``
    (rental or lookup columns such as ``inventory_id``), values unchanged.
    """
    contacts = inputs.patron.select(*CONTACT_COLUMNS)
    facts = labelled_facts(inputs, tuple(c for c in extra if c not in ("film_id",)))
    out = facts.join(contacts, "customer_id")
    return out.select("customer_id", "first_name", "last_name", "email", "name", "active", *extra)


def rental_inventory_lookup(inputs: Inputs) -> DataFrame:
    """Labelled rentals plus the rented copy's ``inventory_id``, sorted by category name (NULLs last).

    Customer and copy break ties, so a common name is sorted by many tasks.
    """
    return customer_rental_categories(inputs, extra=("inventory_id",)).orderBy(
        F.col("name").asc_nulls_last(), "customer_id", "inventory_id"
    )


# SQL (DuckDB dialect, tables registered under their own names) stating the
# labelled rentals: every rental joined by equal ids to its customer, copy,
# film, bridge rows and category.
LABELLED_RENTALS_CTE = """
labelled as (
  select r.rental_id, r.rental_date, r.inventory_id, r.customer_id, p.first_name, p.last_name, p.email,
         p.active, p.store_id, p.create_date, f.film_id, c.category_id, c.name
  from rental r
  join patron p on r.customer_id = p.customer_id
  join inventory i on r.inventory_id = i.inventory_id
  join film f on i.film_id = f.film_id
  join film_category fc on f.film_id = fc.film_id
  join category c on fc.category_id = c.category_id)
"""

CUSTOMER_RENTAL_CATEGORIES_SQL = (
    "with " + LABELLED_RENTALS_CTE + "select customer_id, first_name, last_name, email, name, active from labelled"
)

RENTAL_INVENTORY_LOOKUP_SQL = (
    "with " + LABELLED_RENTALS_CTE
    + "select customer_id, first_name, last_name, email, name, active, inventory_id from labelled order by name nulls last"
)

"""Declared schemas of the input and derived tables, and the report labels."""

from __future__ import annotations

from pyspark.sql import types as T

# The sixteen category labels that get their own detailed-report column, in
# column order, each with its column name (lower case; Sci-Fi becomes sci_fi).
REPORT_LABELS: list[tuple[str, str]] = [
    ("Action", "action"),
    ("Animation", "animation"),
    ("Children", "children"),
    ("Classics", "classics"),
    ("Comedy", "comedy"),
    ("Documentary", "documentary"),
    ("Drama", "drama"),
    ("Family", "family"),
    ("Foreign", "foreign"),
    ("Games", "games"),
    ("Horror", "horror"),
    ("Music", "music"),
    ("New", "new"),
    ("Sci-Fi", "sci_fi"),
    ("Sports", "sports"),
    ("Travel", "travel"),
]

LABEL_COLUMNS: list[str] = [column for _, column in REPORT_LABELS]

# Declared string limits of the stored summary report (VARCHAR lengths).
SUMMARY_LIMITS: dict[str, int] = {
    "first_name": 45,
    "last_name": 45,
    "email": 50,
    "preferred_category": 45,
    "status": 10,
}

INT32_MAX = 2147483647
INT32_MIN = -2147483648


BIGINT, INT, STRING, DATE, TIMESTAMP = T.LongType(), T.IntegerType(), T.StringType(), T.DateType(), T.TimestampNTZType()


def _columns(**types: T.DataType) -> T.StructType:
    """A schema whose columns may all be NULL."""
    return T.StructType([T.StructField(name, kind) for name, kind in types.items()])


# Input tables, as read.  All fields nullable; ids are 64-bit.
INPUT_SCHEMAS: dict[str, T.StructType] = {
    "rental": _columns(
        rental_id=BIGINT, rental_date=TIMESTAMP, inventory_id=BIGINT, customer_id=BIGINT,
        return_date=TIMESTAMP, staff_id=INT, last_update=TIMESTAMP
    ),
    "rental_appends": _columns(
        batch_id=BIGINT, rental_date=TIMESTAMP, inventory_id=BIGINT, customer_id=BIGINT,
        return_date=TIMESTAMP, staff_id=INT, last_update=TIMESTAMP
    ),
    "patron": _columns(
        customer_id=BIGINT, store_id=INT, first_name=STRING, last_name=STRING, email=STRING,
        active=INT, create_date=DATE, last_update=TIMESTAMP
    ),
    "inventory": _columns(inventory_id=BIGINT, film_id=BIGINT, store_id=INT, last_update=TIMESTAMP),
    "film": _columns(
        film_id=BIGINT, title=STRING, description=STRING, release_year=INT, language_id=INT,
        rental_duration=INT, rental_rate=T.DecimalType(4, 2), length=INT,
        replacement_cost=T.DecimalType(5, 2), rating=STRING, special_features=T.ArrayType(STRING),
        last_update=TIMESTAMP
    ),
    "film_category": _columns(film_id=BIGINT, category_id=INT, last_update=TIMESTAMP),
    "category": _columns(category_id=INT, name=STRING, last_update=TIMESTAMP),
}

# Order in which the input tables are listed.
INPUT_TABLES: list[str] = [
    "rental",
    "rental_appends",
    "patron",
    "inventory",
    "film",
    "film_category",
    "category",
]

RENTAL_COLUMNS: list[str] = [f.name for f in INPUT_SCHEMAS["rental"].fields]
APPEND_COLUMNS: list[str] = [f.name for f in INPUT_SCHEMAS["rental_appends"].fields]

# Derived tables.
LABELLED_RENTALS_SCHEMA = _columns(
    customer_id=BIGINT, first_name=STRING, last_name=STRING, email=STRING, name=STRING, active=INT
)
PREFERRED_SCHEMA = _columns(customer_id=BIGINT, mode=STRING)
DETAILED_REPORT_SCHEMA = _columns(
    customer_id=BIGINT, first_name=STRING, last_name=STRING, email=STRING, status=INT,
    **dict.fromkeys(LABEL_COLUMNS, INT), total_rentals=INT, preferred_film_category=STRING
)
SUMMARY_REPORT_SCHEMA = _columns(
    customer_id=BIGINT, first_name=STRING, last_name=STRING, email=STRING, preferred_category=STRING, status=STRING
)
# One row per (insert batch, customer) whose favourite the batch changes.
FAVOURITE_ALERT_SCHEMA = _columns(batch_id=BIGINT, customer_id=BIGINT, old_favourite=STRING, new_favourite=STRING)

# The same as handed to the mailing system, where a later row of a batch and customer replaces an earlier one.
EXPORTED_ALERT_SCHEMA = T.StructType([*FAVOURITE_ALERT_SCHEMA.fields, T.StructField("withdrawn", T.BooleanType())])

DERIVED_TABLES: list[str] = [
    "customer_rental_categories",
    "preferred_category",
    "detailed_report",
    "summary_report",
]

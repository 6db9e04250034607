"""Customer film-category preference reports on Spark.

The library joins a rental history to its customer and catalogue tables,
finds each customer's favourite category, builds a detailed per-category
report and a short marketing summary, reconciles those reports with the
source data, and keeps them fresh as new rentals arrive in batches or as a
stream.  Every job is expressed with DataFrame / Spark SQL / Structured
Streaming operators so that Catalyst plans it and the cluster runs it.
"""

from affinity.schemas import REPORT_LABELS, SUMMARY_LIMITS

__all__ = ["REPORT_LABELS", "SUMMARY_LIMITS"]

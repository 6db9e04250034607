"""DataFrame operators: labelling joins, per-customer counts, reports, checks and analyses."""

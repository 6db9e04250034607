"""Column expressions shared by the reports: status labels, label folding, safe narrowing."""

from affinity.functions.columns import (
    decode_status,
    fold_label,
    fold_label_udf,
    guard_lengths,
    narrow_to_int,
    normalise_email,
    sum_columns,
)

__all__ = [
    "decode_status",
    "fold_label",
    "fold_label_udf",
    "guard_lengths",
    "narrow_to_int",
    "normalise_email",
    "sum_columns",
]

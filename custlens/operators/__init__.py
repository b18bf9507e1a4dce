"""DataFrame-level operators shared by the cleaning, feature and check plans."""

from custlens.operators.dedupe import drop_null_keys, first_per_key, winner_order
from custlens.operators.ranking import exact_ntile, ntile_by_value
from custlens.operators.keys import any_null, key_json, key_struct, rows_with, rows_without

__all__ = [
    "any_null",
    "drop_null_keys",
    "exact_ntile",
    "first_per_key",
    "key_json",
    "key_struct",
    "ntile_by_value",
    "rows_with",
    "rows_without",
    "winner_order",
]

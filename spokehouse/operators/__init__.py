"""Reusable DataFrame operators of the warehouse.

- ``newest_per_key``: keep one record per key, newest first, with a total
  tie-break (pre-aggregated on the map side, so a hot key stays cheap).
- ``add_validity_end``: rebuild type-2 validity ranges from start dates, also
  when one key holds a large share of all versions.
- ``number_rows``: gap-free surrogate keys 1..N in a total order, computed in
  parallel (range-sorted partitions plus per-partition offsets).
- ``left_lookup``: left join of a large table to a lookup table that may
  repeat its keys; ``broadcast_if_small`` measures a side before it is broadcast.
- ``shares_of``, ``shared_lookup``, ``aggregate_by_key``: joins and distinct counts whose tasks stay
  of one size however large a table or one of its keys is.
- ``materialize``: cut lineage with a reliable checkpoint; ``store`` does so for large tables, as Parquet files.
"""

from spokehouse.operators.dedup import newest_per_key
from spokehouse.operators.lookup import broadcast_if_small, left_lookup
from spokehouse.operators.materialize import materialize, store
from spokehouse.operators.shares import aggregate_by_key, shared_lookup, shares_of
from spokehouse.operators.surrogate import number_rows
from spokehouse.operators.validity import add_validity_end

__all__ = ["add_validity_end", "aggregate_by_key", "broadcast_if_small", "left_lookup", "materialize", "newest_per_key",
           "number_rows", "shared_lookup", "shares_of", "store"]

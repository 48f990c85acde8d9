"""Generic DataFrame operators for star-schema loads.

They take column names, so they work on any star schema: survivorship,
consecutive surrogate keys, key resolution, integrity checks and set
operations.
"""

from starmart.operators.components import connected_components
from starmart.operators.keys import (
    assign_consecutive_ids,
    broadcast_if_small,
    expand_copies,
    resolve_key,
    running_total,
    unresolved_keys,
)
from starmart.operators.precedence import first_by_precedence
from starmart.operators.quality import (
    ColumnRules,
    check_columns,
    check_references,
    check_unique,
)
from starmart.operators.sets import append_new, union_distinct, union_sources

__all__ = [
    "ColumnRules",
    "append_new",
    "assign_consecutive_ids",
    "broadcast_if_small",
    "check_columns",
    "check_references",
    "check_unique",
    "connected_components",
    "expand_copies",
    "first_by_precedence",
    "resolve_key",
    "running_total",
    "union_distinct",
    "union_sources",
    "unresolved_keys",
]

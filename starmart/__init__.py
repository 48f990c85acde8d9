"""starmart: build a sales data mart from three stores and analyse it with Spark.

The package merges a relational shop database, nested order documents and an
all-text till export into one star schema (five dimensions, an address history
and a line-level sales fact), checks it, publishes it, and answers reports and
OLAP operations (slice, dice, drill-down, roll-up, pivot) over it.

Every operator is a plain function over DataFrames built from Spark's own
expressions, so Catalyst plans, prunes and pushes down the whole job.
"""

__all__ = ["config", "schemas", "functions", "sources", "operators", "plans", "streaming", "jobs"]

"""tidemark: event-time analytics for user-behaviour, text and amount feeds on Spark.

Operators are plain ``DataFrame -> DataFrame`` functions built from Spark's
built-in expressions, so Catalyst plans, prunes and pushes them down.  Jobs that
depend on arrival order (watermarks, running totals, count windows) use a
two-phase ordered scan over range-partitioned blocks so that a hot key or a
burst of arrivals never lands in a single task.
"""

__version__ = "0.1.0"

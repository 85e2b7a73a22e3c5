"""Distributed shift-staffing analytics on Spark.

The library turns a volunteer sign-up export and an organisers' shift catalog
into validated sign-ups, a capacity-limited assignment of people to slots, a
check-in roster and the reports built on it (coverage per day and venue,
per-person workload, shirt counts, a de-duplicated contact list).

Every operator is a ``DataFrame -> DataFrame`` transformation made of built-in
Spark SQL functions, so Catalyst plans it and the work stays in the JVM.
"""

from roster_engine.config import DEFAULT_EVENT, NULL_TOKENS, RunConfig

__all__ = ["DEFAULT_EVENT", "NULL_TOKENS", "RunConfig"]

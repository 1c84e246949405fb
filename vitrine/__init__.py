"""Spark jobs for a retail marketplace's order data.

The package lands paginated API extractions as dated raw ("bronze") feeds,
cleans and validates them into one-row-per-key ("silver") tables, and builds
a star schema with daily revenue ("gold") plus profiling, audit and
analytics reports.  Every job is a composition of DataFrame operations, so
Catalyst plans it and Spark distributes it.
"""

from vitrine.config import DEFAULT_AS_OF, DEFAULT_RUN_DATE, UNKNOWN

__all__ = ["DEFAULT_AS_OF", "DEFAULT_RUN_DATE", "UNKNOWN"]

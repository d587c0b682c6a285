"""starledger: consolidate inconsistent multi-company ERP extracts into a trusted star schema on Spark.

The package is a set of plain functions over DataFrames:

* ``functions``  column rules (cleaning, time zones, keys, rounding, calendars)
* ``sources``    reading and landing extracts, writing monitor outputs
* ``operators``  staging, dimensions, facts, checks, audits, features, detectors, volume
* ``plans``      whole jobs and named queries composed from the operators
* ``streaming``  the live volume monitor over a stream of extracts
"""

from starledger.settings import Settings, DEFAULT_SETTINGS

__all__ = ["Settings", "DEFAULT_SETTINGS"]

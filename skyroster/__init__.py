"""skyroster: airline schedule and reservation jobs on Spark.

The package turns five stored tables (airports, aircraft, passengers,
flights, reservations) and four raw comma-separated feeds into validated
tables, audits and reports, all as DataFrame plans that Catalyst optimises
and that partition by their natural keys.

Sub-packages:

* ``sources``    reading and writing the stored tables and the raw feeds
* ``functions``  column expressions: CSV splitting, strict casts, durations,
                 Python-compatible text formatting
* ``operators``  audits, rotations, reports and analytics over stored tables
* ``plans``      change-log plans: per-line checks, merges and the
                 file-by-file all-or-nothing replay of feeds and logs
* ``streaming``  Structured Streaming versions of the feed jobs
* ``jobs``       one function per job taking ``(spark, tables_dir)``
"""

__all__ = ["__version__"]
__version__ = "0.1.0"

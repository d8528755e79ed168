"""Dated snapshot loads of JSON case records, built on Spark DataFrames.

The package turns raw daily extracts (JSON pages, JSON Lines files or a landed
table of text columns) into a typed table partitioned by ``process_date`` and
reloads one date at a time, idempotently, in a Parquet catalog table or a JDBC
database. Monitoring helpers read a scheduler's run log.

Modules:

* ``functions``: column expressions (strict casts, date checks, JSON fields).
* ``operators``: DataFrame transforms and reports.
* ``sources``: JSON page bodies, JSON Lines files, paged HTTP reads.
* ``targets``: the snapshot table, as a Parquet catalog table or over JDBC.
* ``plans``: whole jobs composed from the above.
* ``streaming``: the same jobs over Structured Streaming.
"""

__version__ = "0.1.0"

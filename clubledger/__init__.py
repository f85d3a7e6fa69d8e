"""clubledger: sales, payments, leads, logs and page audits of a chain of clubs, as Spark jobs.

Sub-packages:

* ``sources``   — declared table schemas, typed scans and remote (JDBC) catalogs.
* ``functions`` — column expressions (range numbers, compact dates, temperatures, ...).
* ``operators`` — DataFrame-in / DataFrame-out building blocks grouped by subject.
* ``plans``     — ready-to-run jobs that bind operators to a folder of tables.
* ``streaming`` — Structured Streaming ingestion and continuous audits.
"""

__version__ = "0.1.0"

"""tessera: warehouse analytics as Spark DataFrame jobs.

Airline analytics, a validated shop detail layer and product mart, sensor
message routing with Structured Streaming, session statistics, a guarded
account ledger, small property-graph queries and flat-file reports, each
written as DataFrame / Spark SQL transformations that Catalyst plans and the
cluster executes.

Subpackages:

* ``sources``   -- readers and writers (Parquet tables, CSV, text, JSON,
  Excel workbooks, JDBC) and the declared schemas of the landed tables.
* ``functions`` -- Column helpers (exact rounding, dates, JSON, parsing).
* ``operators`` -- DataFrame -> DataFrame operators, generic and per domain.
* ``plans``     -- named queries and whole jobs over a folder of tables.
* ``streaming`` -- Structured Streaming ingestion and routing.
"""

__version__ = "0.1.0"

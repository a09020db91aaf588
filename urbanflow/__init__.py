"""urbanflow: a PySpark engine for urban vehicle telemetry.

Loads five JSON feeds (vehicle, GPS, traffic camera, weather, emergency) from a
message bus into typed, key-checked tables and answers monitoring questions
over them in batch or continuously.  Importing the package starts no session.

Packages: ``sources`` (tables, bus, JDBC), ``functions`` (column functions),
``operators`` (DataFrame operators), ``plans`` (jobs taking a session and a
table folder), ``streaming`` (ingest, live views, state tables).
"""

__version__ = "0.1.0"

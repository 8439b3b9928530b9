"""Readers, scans and sinks.

- ``tables``: warehouse tables of a folder, read with explicit schemas.
- ``files``: suffix and day scans, partitioned raw landings, CSV, JSON and JDBC.
- ``warehouse``: catalog tables of a warehouse folder, appends by name, inserts by position, versions.
"""

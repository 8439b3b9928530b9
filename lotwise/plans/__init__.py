"""Composed jobs over a folder of warehouse tables.

- ``jobs``: one function per report or load step, taking ``(spark, base_dir)``.
- ``daily``: one run date end to end, restartable at any step.
- ``loads`` and ``publish``: writes into layer tables with their side outputs and checks.
- ``oracles`` and ``sql/``: expected-result SQL of the jobs for DuckDB.
"""

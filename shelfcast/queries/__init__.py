"""Queries over a folder of raw tables.

Every public function takes ``(spark, folder)`` and returns a DataFrame. Queries that wrap a job run
it in a scratch directory that exists until the application exits; use ``shelfcast.plans`` and
``shelfcast.streaming`` to keep the results. Each module has a companion ``<module>_sql`` with the
equivalent DuckDB SQL for queries that can be expressed in SQL.
"""

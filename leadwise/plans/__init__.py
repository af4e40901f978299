"""Pipelines that combine sources and operators, organized by domain.

In each domain, `jobs` contains the steps that write to a `Store`, and `queries` contains functions
of `(spark, data_dir)` that compute a single result from a directory of exports. Each `.sql` file
is the plain SQL equivalent of the query with the same name; see `leadwise.plans.plain_sql`.
"""

"""Predefined queries over a directory of input tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also write output
take an optional ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Queries that can be expressed in plain SQL have an independent reference
implementation in ``sql/NAME.sql``; see :mod:`wardlens.queries.cross_check`.
"""

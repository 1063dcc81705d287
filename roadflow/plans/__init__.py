"""Predefined queries over a dataset folder. Each takes ``(spark, data_folder)`` and returns a DataFrame.

They wire the operators and jobs to the dataset's tables. Queries that write use a fresh
workspace and return the written data. ``sql/`` has plain SQL equivalents for most of them.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from roadflow.plans import dashboards, forecasting, health, ingestion, live, reports

"""Distributed forecasting for all squares.

Spark resamples, splits and scales the series, determines which squares are eligible for fitting, and distributes the
fits by square, candidate or forecast origin. Only the numerical fitting runs in NumPy, inside a task.

Every forecaster takes the output of ``operators.splits.split_series`` and returns *fits*: one row per square with
test points, containing ``status``, ``predictions`` in traffic units (null unless the status is ``ok``), the actuals
``test`` and ``test_hours``, ``train_seconds``, ``infer_seconds``, ``failure`` and any model-specific columns.
"""

"""DataFrame-to-DataFrame operators that process all grid squares at once.

There are three common input schemas, and a parameter's name indicates which one it expects:

* ``readings``: ``square_id, ts, traffic``. The data can be heavily skewed towards one square, so readings are
  only aggregated, filtered or joined in skew-safe ways, never collected per square.
* ``hourly``: ``square_id, hour_ts, mean_traffic``. Each square has a bounded number of rows (at most 8,784 a year),
  so per-square windows and arrays are safe.
* ``totals``: ``square_id, total``. It grows with the grid and is not assumed to fit on one machine.
"""

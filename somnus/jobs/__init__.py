"""Named jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``: ``train_series``,
``test_series``, ``train_events`` and ``candidate_events``. Jobs that must
write tables write them under the session's shared work folder
(``session.work_root``).
"""

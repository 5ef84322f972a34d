"""skyweave: time-domain sky survey analytics on Spark DataFrames.

Frames of star detections from a camera array are deduplicated, cross-matched
against each camera's template, calibrated per frame, flagged for variability
and grouped into episodes of abnormal brightness.  Users then list and count
episodes by time range and region, run cone searches and fetch light curves.

Layout:

* ``sources``   readers for parquet tables and raw text / FITS inputs
* ``functions`` column expressions (sky geometry, photometry, ids, time)
* ``operators`` DataFrame -> DataFrame building blocks (match, calibrate, ...)
* ``sinks``     Parquet / text / JSON / CSV writers with their layouts
* ``plans``     named end-to-end queries taking ``(spark, root, **params)``
* ``streaming`` Structured Streaming versions of the ingest jobs
"""

__all__ = ["settings"]

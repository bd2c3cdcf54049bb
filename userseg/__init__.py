"""Segment the members of a Q&A site by their activity, on Spark.

The package turns line-oriented XML dumps of a Q&A site's users and posts into
DataFrames, derives numeric, date and tag-profile features, scales them and
groups users and askers with a reproducible k-means whose every pass is one
distributed aggregation. Outputs are labelled points and centroids, as typed
tables partitioned by run or in the original text layout.

Modules:

* ``sources``   -- reading dump lines, parsing records, quarantine, sinks
* ``functions`` -- column expressions (numbers, dates, tags, distances)
* ``operators`` -- DataFrame to DataFrame steps (features, profiles, k-means)
* ``plans``     -- whole jobs and reports, including one function per
  named query that takes ``(spark, base_dir)``
* ``streaming`` -- incremental ingest and incremental asker profiles
"""

__all__ = ["config"]

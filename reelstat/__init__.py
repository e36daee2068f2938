"""reelstat: video-channel analytics as composable Spark DataFrame jobs.

Layers, each a set of pure ``DataFrame -> DataFrame`` functions:

* ``sources``    raw tables, landed API pages, CSV extracts and publishing
* ``functions``  column expressions shared by every layer (casts, durations, text features)
* ``operators``  typed (bronze), enriched (silver) and reporting (gold) tables, history,
                 data checks and audience analytics
* ``plans``      whole jobs over a folder of raw tables: one function per report
* ``streaming``  the same results maintained incrementally with Structured Streaming
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

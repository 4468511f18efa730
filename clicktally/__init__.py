"""clicktally: ad-click stream analytics on Spark.

Deduplicates redelivered clicks, handles late arrivals, counts clicks per ad
per event-time minute, ranks the most-clicked ads, keeps the counts in a
versioned store and answers series, top-N and trailing-window queries over
it.  Every operator is a DataFrame -> DataFrame function; the ``plans``
package wires them to tables on disk and ``streaming`` runs the same rules
as Structured Streaming queries.
"""

__version__ = "0.1.0"

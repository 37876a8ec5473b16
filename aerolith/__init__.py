"""aerolith: flight-operations analytics on Spark.

Raw flight rows (one row per CSV data line, every field text) are cleaned,
flagged and aggregated per month, route and carrier into two gold tables:
``customers`` (twelve measures plus airport and carrier names) and
``airline`` (the same rows plus five derived scores).  Around that core the
package offers file-landing diagnostics, network analytics, streaming
refreshes and a set of reporting queries, all as DataFrame functions.
"""

__all__ = ["schema"]

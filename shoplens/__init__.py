"""shoplens: clickstream analytics for an online shop, built on Spark.

Shopper events (logins, searches, product views, cart changes, payments and
logouts) are turned into windowed traffic and conversion metrics, ranked
product lists, per-user sessions and behavioural audiences, and alerts on
low conversion or failed payments.  Every operator is a ``DataFrame ->
DataFrame`` function, so the same logic serves batch history and
Structured Streaming.
"""

__version__ = "0.1.0"

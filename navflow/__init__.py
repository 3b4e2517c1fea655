"""navflow: portfolio valuation and NAV analytics on Apache Spark.

From a feed of daily stock prices and a table of holdings, navflow values
every portfolio on each trading day on which all of its investor's tickers are
priced, derives daily changes and NAV per share, keeps a validated NAV history
up to date from a valuation feed, and reports all-time, yearly, period and
monthly statistics.  Everything is expressed as DataFrame / Structured
Streaming plans so Catalyst plans the work and the cluster scales it.

Sub-packages:

* ``functions``  column-expression helpers (calendar, money, JSON, dates)
* ``sources``    table readers, feed replay, NAV storage, report files
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end jobs taking ``(spark, data_dir)``
* ``streaming``  Structured Streaming services
"""

__version__ = "0.1.0"

"""adlens: a Spark-native batch analytics library for advertising and access logs.

The daily pipeline geolocates raw ad-serving events with a binned IP range
join, stores them as a day-partitioned detail table and builds request, bid,
display, click and spend funnels per region and per app.  Around it sit the
smaller jobs a data team runs on the same platform: text and JSON parsing,
file, JDBC and catalog reads and writes, keyed-table maintenance, joins,
word counts, page views, unique visitors and top-k rankings, plus streaming
versions of the running counts.

Every function takes and returns Spark DataFrames; nothing is collected to
the driver.
"""

__version__ = "0.1.0"

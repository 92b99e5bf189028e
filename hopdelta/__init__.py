"""hopdelta: link-delay anomaly detection over traceroute measurements, on Spark.

Traceroutes are cleaned inside each row, turned into router-to-router links with
a differential round-trip time (RTT), summarised per link and time bin with an
exact median and a 95% Wilson confidence interval, smoothed into a per-link
baseline, and compared with it to raise delay alarms.  Every step is a
``DataFrame -> DataFrame`` function; the caller owns the ``SparkSession``.
"""

from hopdelta.params import DetectionParams

__all__ = ["DetectionParams"]

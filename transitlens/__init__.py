"""transitlens: public-transport timetable analytics on Spark.

Feeds in the GTFS layout (stops, stop_times, trips, routes, shapes, calendar,
calendar_dates, agency) are read as DataFrames keyed by ``feed_id``.  The jobs
work out which trips run on given dates, how often each stop, line and
stop-to-stop segment is served per time window, cut route shapes into segments
with lengths in metres, validate and land raw feed deliveries, and export the
results as map layers.  Every job is a DataFrame plan; nothing is collected to
the Spark driver.
"""

__version__ = "0.1.0"

"""Which stops public transport reaches from a given one, and when at the earliest.

The search goes in rounds, one for each further vehicle.  Only stops that were reached
earlier than before let passengers board again, and only trips boarded in a round are
walked through.  Visits outside the time budget are left out before the first round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from transitlens.functions.times import to_seconds
from transitlens.operators.services import DateRange, active_services
from transitlens.operators.visits import distinct_visits
from transitlens.session import reusable, spread
from transitlens.sources.tables import Feed

TRIP_KEYS = ["feed_id", "service_date", "trip_id"]
STOP_KEYS = ["feed_id", "service_date", "stop_id"]


def visits_between(feed: Feed, days: DateRange, first_s: int, last_s: int) -> DataFrame:
    """Visits of running trips of every mode with a departure or an arrival in the given seconds.

    A time outside them is null, as nobody can use it.  Visits meet their trips and lose their copies in
    tasks that stay small.
    """
    def within(time: str):
        return F.transform(F.array(to_seconds(F.col(time))), lambda s: F.when(s.between(first_s, last_s), s))[0]

    running = (spread(feed.trips.join(active_services(feed, days), ["feed_id", "service_id"]).select(*TRIP_KEYS), "feed_id", "trip_id")
               .groupBy("feed_id", "trip_id").agg(F.collect_set("service_date").alias("dates")))
    times = feed.stop_times.select("feed_id", "trip_id", "stop_id", "stop_sequence", within("arrival_time").alias("arrival_s"),
                                   within("departure_time").alias("departure_s")) \
        .filter(F.col("arrival_s").isNotNull() | F.col("departure_s").isNotNull())
    return (distinct_visits(spread(times, "feed_id", "trip_id").join(running, ["feed_id", "trip_id"]), ["dates"])
            .withColumn("service_date", F.explode("dates")).drop("dates"))


def ride(visits: DataFrame, waiting: DataFrame) -> DataFrame:
    """(stop, arrival_s): the earliest arrivals by one vehicle from the stops in ``waiting``.

    One may board a visit that departs no earlier than one waits there, and leave at a later
    visit of the trip that arrives no earlier than that departure.
    """
    boarded = (visits.join(waiting.withColumnRenamed("arrival_s", "since_s"), STOP_KEYS)
               .filter(F.col("departure_s") >= F.col("since_s"))
               .select(*TRIP_KEYS, "stop_sequence", F.col("departure_s").alias("boarded_s")))
    # boarding places and places to leave lie in one order along each trip; of all boardings
    # before a visit the earliest decides
    trips = boarded.select(*TRIP_KEYS).distinct()
    leaving = (visits.filter(F.col("arrival_s").isNotNull()).join(trips, TRIP_KEYS, "left_semi")
               .select(*TRIP_KEYS, "stop_sequence", "stop_id", "arrival_s", F.lit(None).cast("bigint").alias("boarded_s")))
    before = W.partitionBy(*TRIP_KEYS).orderBy("stop_sequence").rangeBetween(W.unboundedPreceding, -1)
    both = spread(leaving.unionByName(boarded, allowMissingColumns=True), *TRIP_KEYS).withColumn("first_s", F.min("boarded_s").over(before))
    return (both.filter(F.col("arrival_s") >= F.col("first_s"))
            .groupBy(*STOP_KEYS).agg(F.min("arrival_s").alias("arrival_s")))


def reachable_stops(feed: Feed, days: DateRange, origins: DataFrame, start_s: int, budget_s: int) -> DataFrame:
    """Every stop reached by ``start_s + budget_s`` from the ``origins`` (feed, date, stop), with the earliest second.

    Changes take no time and need the same stop; there may be any number of them.
    """
    visits = reusable(visits_between(feed, days, start_s, start_s + budget_s))
    reached = reusable(origins.select(*STOP_KEYS).distinct().withColumn("arrival_s", F.lit(start_s).cast("bigint")))
    waiting = reached
    while not waiting.isEmpty():
        known = reached.withColumnRenamed("arrival_s", "known_s")
        waiting = reusable(ride(visits, waiting).join(known, STOP_KEYS, "left")
                           .filter(F.col("known_s").isNull() | (F.col("arrival_s") < F.col("known_s"))).drop("known_s"))
        reached = reusable(reached.unionByName(waiting).groupBy(*STOP_KEYS).agg(F.min("arrival_s").alias("arrival_s")))
    return reached.withColumn("travel_s", F.col("arrival_s") - start_s)

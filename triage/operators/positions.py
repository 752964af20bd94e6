"""Where units were at given times, by what had arrived until then, and which were nearest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from triage.sources.tables import broadcast_if_small, collect_small

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Distance on a sphere between two points given in degrees."""
    half_lat, half_lng = (F.sin(F.radians(b - a) / 2) for a, b in ((lat_a, lat_b), (lng_a, lng_b)))
    chord = half_lat * half_lat + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half_lng * half_lng
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def for_each_unit(times: DataFrame, units: DataFrame) -> DataFrame:
    """Every row of ``times`` with every ``unit_id`` of the roster.

    The times alone are so small that few tasks would hold them, and each of these would
    write the whole product. They are spread over as many as a shuffle has.
    """
    roster = F.array(*[F.lit(r["unit_id"]) for r in collect_small(units.select("unit_id").distinct(), "the unit roster")])
    tasks = int(times.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return times.repartition(tasks).select("*", F.explode(roster.cast("array<string>")).alias("unit_id"))


def places_at(reports: DataFrame, times: DataFrame, units: DataFrame) -> DataFrame:
    """``at, places``: for each time, all units with their place as known then.

    ``reports`` has ``unit_id, arrival_ts, sent, gps_lat, gps_lng``, none null;
    ``times`` has distinct times ``at``; ``units`` is the roster with home positions.
    A unit's place is that of its report sent last among those arrived by then, of
    several the northernmost, then easternmost; without a report it is its home.

    A few units send everything, so their history is cut into minutes. What was
    known when a minute began comes from one row per unit and minute; only reports of
    the minute itself are put in order with the times asked for.
    """
    place = F.struct("sent", "gps_lat", "gps_lng")
    minute = F.date_trunc("minute", "at")
    known = (reports.groupBy("unit_id", F.col("arrival_ts").alias("at")).agg(F.max(place).alias("place"))
             .select("unit_id", "at", minute.alias("minute"), "place", F.lit(False).alias("asked")))
    no_place = F.lit(None).cast(known.schema["place"].dataType).alias("place")
    asked = for_each_unit(times.select("at"), units).select("unit_id", "at", minute.alias("minute"), no_place, F.lit(True).alias("asked"))
    events = known.unionByName(asked)
    asked_minutes = for_each_unit(times.select(minute.alias("minute")).distinct(), units).select("unit_id", "minute", no_place)
    earlier = Window.partitionBy("unit_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    begun = (known.select("unit_id", "minute", "place").unionByName(asked_minutes)
             .groupBy("unit_id", "minute").agg(F.max("place").alias("place"))
             .select("unit_id", "minute", F.max("place").over(earlier).alias("before")))
    until = Window.partitionBy("unit_id", "minute").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = (events.withColumn("place", F.max("place").over(until)).where("asked")
              .join(begun, ["unit_id", "minute"])
              .select("unit_id", "at", F.greatest("place", "before").alias("place")))
    homes = broadcast_if_small(units.select("unit_id", "base_lat", "base_lng"))
    return (latest.join(homes, "unit_id")
            .groupBy("at").agg(F.collect_list(F.struct(
                "unit_id", F.coalesce("place.gps_lat", "base_lat").alias("lat"),
                F.coalesce("place.gps_lng", "base_lng").alias("lng"))).alias("places")))


def nearest_units(alerts: DataFrame, places: DataFrame, count: int = 3) -> DataFrame:
    """The ``count`` units nearest to each alert, without its own ``senders``; equal distances go by unit id.

    ``alerts`` has ``message_id, file_name, at, gps_lat, gps_lng, senders``. As many
    places as the roster has units are compared within the alert's row.
    """
    others = F.filter("places", lambda p: ~F.array_contains("senders", p["unit_id"]))
    ranked = F.slice(F.array_sort(F.transform(others, lambda p: F.struct(
        great_circle_km(F.col("gps_lat"), F.col("gps_lng"), p["lat"], p["lng"]).alias("distance_km"),
        p["unit_id"].alias("unit_id")))), 1, count)
    return (alerts.join(places, "at").select("message_id", "file_name", F.posexplode(ranked).alias("rank", "unit"))
            .select("message_id", "file_name", (F.col("rank") + 1).alias("rank"), "unit.unit_id", "unit.distance_km"))

"""Daily temperatures against those of the nearest stations, to find drifting sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TIME = "observation_timestamp"
NEIGHBOURS = 5
FINEST = 20  # cells halve in width from level to level, down to about 24 metres

NEIGHBOUR_TEMPERATURE_CHECK_SQL = """
WITH spots AS (
  SELECT station_id, latitude AS east, longitude AS north
  FROM (SELECT station_id, latitude, longitude,
               ROW_NUMBER() OVER (PARTITION BY station_id
                                  ORDER BY COUNT(*) DESC, latitude, longitude) AS n
        FROM weather_obs
        WHERE latitude IS NOT NULL AND longitude IS NOT NULL
          AND station_id IN (SELECT station_id FROM stations)
        GROUP BY station_id, latitude, longitude)
  WHERE n = 1),
near AS (
  SELECT a.station_id, b.station_id AS other,
         ROW_NUMBER() OVER (PARTITION BY a.station_id ORDER BY
           POWER(SIN(RADIANS(b.north - a.north) / 2), 2)
           + COS(RADIANS(a.north)) * COS(RADIANS(b.north))
             * POWER(SIN(RADIANS(b.east - a.east) / 2), 2), b.station_id) AS n
  FROM spots a JOIN spots b ON a.station_id <> b.station_id),
daily AS (
  SELECT station_id, CAST(observation_timestamp AS DATE) AS obs_date, AVG(temperature) AS mean
  FROM weather_obs
  WHERE temperature IS NOT NULL AND observation_timestamp IS NOT NULL
    AND station_id IN (SELECT station_id FROM spots)
  GROUP BY station_id, CAST(observation_timestamp AS DATE))
SELECT d.station_id, d.obs_date, d.mean AS average_temperature, COUNT(o.mean) AS neighbours,
       AVG(o.mean) AS neighbour_temperature, d.mean - AVG(o.mean) AS difference
FROM daily d
LEFT JOIN near n ON n.station_id = d.station_id AND n.n <= 5
LEFT JOIN daily o ON o.station_id = n.other AND o.obs_date = d.obs_date
GROUP BY d.station_id, d.obs_date, d.mean
"""


def station_positions(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Each known station's most frequent position, in degrees ``north`` and ``east``.

    Readings store the true longitude as latitude and the other way round.  Ties go to the
    smaller stored latitude, then longitude; stations without coordinates are left out.
    """
    return (obs.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .groupBy("station_id", "latitude", "longitude").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("station_id")
            .agg(F.min(F.struct(-F.col("n"), "latitude", "longitude")).alias("spot"))
            .join(stations.select("station_id"), "station_id", "left_semi")
            .select("station_id", F.col("spot.longitude").alias("north"),
                    F.col("spot.latitude").alias("east")))


def nearest_stations(positions: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """The ``count`` other stations nearest to each by great-circle distance, ties by id.

    Stations are placed in cubic cells of every size.  A position looks around its smallest
    cell that holds enough stations: as that many lie within the cell's diagonal, the nearest
    ones are at most two cells away.  So stations only ever meet those of their surroundings.
    Of the stations at one position, those with the smallest ids stand for all.
    """
    enough = count + 1  # a station finds itself as well
    spot = ["north", "east"]
    at_spot = Window.partitionBy(*spot).orderBy("station_id")
    north, east = F.radians("north"), F.radians("east")
    axes = {"x": F.cos(north) * F.cos(east), "y": F.cos(north) * F.sin(east), "z": F.sin(north)}
    cell = ["level", *axes]
    cells = (positions.withColumn("n", F.row_number().over(at_spot)).where(F.col("n") <= enough)
             .select("station_id", *spot, *[F.floor((v + 1) / 4 * 2 ** FINEST).alias(a)
                                            for a, v in axes.items()])
             .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(FINEST))))
             .select("station_id", *spot, "level", *[
                 F.expr(f"shiftright({a}, {FINEST} - level)").alias(a) for a in axes]))
    full = (cells.groupBy(*cell).agg(F.count(F.lit(1)).alias("n"))
            .where((F.col("n") >= enough) | (F.col("level") == 0)).select(*cell))
    around = (cells.join(full, cell, "left_semi").groupBy(*spot)
              .agg(F.max(F.struct(*cell)).alias("home")).select(*spot, "home.*"))
    for axis in axes:
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 2, F.col(axis) + 2)))
    others = cells.select(*cell, F.col("station_id").alias("neighbour_id"),
                          F.col("north").alias("_north"), F.col("east").alias("_east"))
    # Half the squared chord grows with the distance along the sphere.
    apart = (F.pow(F.sin(F.radians(F.col("_north") - F.col("north")) / 2), F.lit(2))
             + F.cos(north) * F.cos(F.radians("_north"))
             * F.pow(F.sin(F.radians(F.col("_east") - F.col("east")) / 2), F.lit(2)))
    nearest = Window.partitionBy(*spot).orderBy("apart", "neighbour_id")
    found = (around.join(others, cell).select(*spot, "neighbour_id", apart.alias("apart"))
             .withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= enough))
    ranked = F.array_sort(F.collect_list(F.struct("place", "neighbour_id")))
    return (positions.join(found, spot).where(F.col("station_id") != F.col("neighbour_id"))
            .groupBy("station_id").agg(F.slice(ranked, 1, count).alias("near"))
            .select("station_id", F.explode("near.neighbour_id").alias("neighbour_id")))


def neighbour_temperature_check(obs: DataFrame, positions: DataFrame) -> DataFrame:
    """Each station's mean temperature per UTC day beside that of its nearest stations.

    ``positions`` comes from :func:`station_positions`.  Readings are reduced to daily means
    before stations are compared.  ``neighbours`` counts the nearest stations with a mean on
    that day; without any, their mean and the difference are NULL.
    """
    daily = (obs.where(F.col(TIME).isNotNull() & F.col("temperature").isNotNull())
             .groupBy("station_id", F.to_date(TIME).alias("obs_date"))
             .agg(F.avg("temperature").alias("average_temperature"))
             .join(positions.select("station_id"), "station_id", "left_semi"))
    theirs = (daily.withColumnsRenamed({"station_id": "neighbour_id", "average_temperature": "mean"})
              .join(nearest_stations(positions), "neighbour_id")
              .groupBy("station_id", "obs_date")
              .agg(F.count(F.lit(1)).alias("neighbours"),
                   F.avg("mean").alias("neighbour_temperature")))
    return daily.join(theirs, ["station_id", "obs_date"], "left").select(
        "station_id", "obs_date", "average_temperature",
        F.coalesce("neighbours", F.lit(0).cast("long")).alias("neighbours"),
        "neighbour_temperature",
        (F.col("average_temperature") - F.col("neighbour_temperature")).alias("difference"))

"""Per-trip features: distances, bearing, calendar parts, clusters, group
speeds fitted on train trips and route data.

Train and test trips are one table; a NULL ``trip_duration`` marks a test trip.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewright.functions.columns import col, md5_bucket
from featurewright.functions.geo import bearing, grid_round, haversine, manhattan
from featurewright.operators.aggregation import other_fold_means
from featurewright.operators.metrics import rmsle
from featurewright.session import materialize
from featurewright.sources.tables import read_table

KEY = "id"
TARGET = "trip_duration"
PICK = ("pickup_latitude", "pickup_longitude")
DROP = ("dropoff_latitude", "dropoff_longitude")
ROUTE_COLUMNS = ["total_distance", "total_travel_time", "number_of_steps"]

# Group-speed lookups: key sets without a minimum count (mean haversine speed only) ...
SPEED_ONLY_KEYS = [["pickup_date"], ["hour"]]
# ... key sets with mean haversine and Manhattan speed and the trip count, kept at 100 trips or more ...
SPEED_KEYS = [
    ["hour", "center_cluster"], ["hour", "pickup_cluster"], ["hour", "dropoff_cluster"], ["pickup_date", "hour"],
    ["pickup_date", "hour", "pickup_cluster"], ["pickup_date", "hour", "center_cluster"],
    ["pickup_date", "hour", "dropoff_cluster"], ["pickup_lat_bin", "pickup_long_bin"],
    ["dropoff_lat_bin", "dropoff_long_bin"],
]
# ... and cluster pairs with mean haversine speed, mean log duration and the trip count.
DURATION_KEYS = [["pickup_cluster", "center_cluster"], ["center_cluster", "dropoff_cluster"],
                 ["pickup_cluster", "dropoff_cluster"]]
MIN_GROUP_TRIPS = 100


def trip_fold(folds: int) -> Column:
    """Seeded fold of a trip, from 0."""
    return md5_bucket(1001, col(KEY), folds)


def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_trips")


def geo_calendar(trips: DataFrame) -> DataFrame:
    """Distances, bearing, true midpoint and pickup calendar parts."""
    a1, o1 = col(PICK[0]), col(PICK[1])
    a2, o2 = col(DROP[0]), col(DROP[1])
    ts = col("pickup_datetime")
    return trips.select(
        "*",
        haversine(a1, o1, a2, o2).alias("haversine_distance"),
        manhattan(a1, o1, a2, o2).alias("manhattan_distance"),
        bearing(a1, o1, a2, o2).alias("bearing_traveled"),
        ((a1 + a2) / 2).alias("center_latitude"),
        ((o1 + o2) / 2).alias("center_longitude"),
        F.to_date(ts).alias("pickup_date"),
        F.month(ts).alias("month"),
        F.weekofyear(ts).alias("weekofYear"),
        F.dayofmonth(ts).alias("dayofMonth"),
        F.weekday(ts).alias("dayofWeek"),
        F.hour(ts).alias("hour"),
        (col("store_and_fwd_flag") == "Y").alias("store_and_fwd"),
    )


GEO_CALENDAR_COLUMNS = [
    "haversine_distance", "manhattan_distance", "bearing_traveled", "center_latitude", "center_longitude",
    "pickup_date", "month", "weekofYear", "dayofMonth", "dayofWeek", "hour", "store_and_fwd",
]


def taxi_geo_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances, bearing, midpoint and calendar parts per trip."""
    return geo_calendar(load_trips(spark, data_dir)).select(KEY, *GEO_CALENDAR_COLUMNS)


def route_union(routes: DataFrame) -> DataFrame:
    """All route rows of all route files; a trip routed twice appears twice."""
    return routes.select(KEY, *ROUTE_COLUMNS)


def taxi_route_files_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """The route files read as one table of route distance, time and steps."""
    return route_union(read_table(spark, data_dir, "taxi_routes"))


def taxi_route_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route data attached to every trip by id, trips without a route kept."""
    trips = load_trips(spark, data_dir).select(KEY, "pickup_datetime", TARGET)
    return trips.join(taxi_route_files_union(spark, data_dir), KEY, "left")


def endpoint_points(trips: DataFrame) -> DataFrame:
    """Every train trip's pickup and drop-off as two rows of one point set."""
    train = trips.filter(col(TARGET).isNotNull())
    return train.select(KEY, F.inline(F.array(
        F.struct(F.lit("pickup").alias("end"), col(PICK[0]).alias("latitude"), col(PICK[1]).alias("longitude")),
        F.struct(F.lit("dropoff").alias("end"), col(DROP[0]).alias("latitude"), col(DROP[1]).alias("longitude")),
    )))


def taxi_endpoint_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked pickup and drop-off coordinates of train trips."""
    return endpoint_points(load_trips(spark, data_dir))


def fit_centroids(trips: DataFrame, k: int = 100, seed: int = 1) -> list[list[float]]:
    """k-means centroids (latitude, longitude) of all train end points.

    The fit is a distributed ``pyspark.ml`` KMeans; only the k centroids come
    back to the driver.
    """
    pts = endpoint_points(trips).select(array_to_vector(F.array("latitude", "longitude")).alias("features"))
    pts = materialize(pts)
    n_distinct = pts.select(F.col("features").cast("string")).distinct().count()
    model = KMeans(k=min(k, max(n_distinct, 1)), seed=seed, maxIter=100, tol=1e-9, initSteps=5).fit(pts)
    return [list(map(float, c)) for c in model.clusterCenters()]


def nearest_centroid(lat, lng, centroids: list[list[float]]):
    """Index of the nearest centroid by squared Euclidean distance in degrees
    (smallest index on ties), evaluated against a literal centroid array."""
    cents = F.lit(centroids)
    d = F.transform(cents, lambda c, i: F.struct(
        (F.pow(lat - c[0], 2) + F.pow(lng - c[1], 2)).alias("d"), i.alias("i")))
    return F.array_min(d)["i"].cast("int")


def with_clusters(df: DataFrame, centroids: list[list[float]]) -> DataFrame:
    return df.select(
        "*",
        nearest_centroid(col(PICK[0]), col(PICK[1]), centroids).alias("pickup_cluster"),
        nearest_centroid(col(DROP[0]), col(DROP[1]), centroids).alias("dropoff_cluster"),
        nearest_centroid((col(PICK[0]) + col(DROP[0])) / 2, (col(PICK[1]) + col(DROP[1])) / 2,
                         centroids).alias("center_cluster"),
    )


def taxi_pickup_clusters(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Nearest of 100 fitted centroids for each trip's pickup, drop-off and midpoint."""
    trips = load_trips(spark, data_dir)
    cents = fit_centroids(trips, k)
    return with_clusters(trips, cents).select(KEY, "pickup_cluster", "dropoff_cluster", "center_cluster")


def speed(distance, duration):
    return F.try_divide(1000 * distance, duration.cast("double"))


def taxi_grid_cell_speed(spark: SparkSession, data_dir: str, min_trips: int = 100) -> DataFrame:
    """Mean haversine speed per pickup cell (three decimals) with enough train trips."""
    t = load_trips(spark, data_dir).filter(col(TARGET).isNotNull())
    s = speed(haversine(col(PICK[0]), col(PICK[1]), col(DROP[0]), col(DROP[1])), col(TARGET))
    agg = t.groupBy(grid_round(col(PICK[0])).alias("lat_bin"), grid_round(col(PICK[1])).alias("long_bin")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg(s).alias("avg_speed_h"))
    return agg.filter(F.col("trips") >= min_trips)


def taxi_holdout_rmsle(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSLE of a distance-based duration guess on a seeded 80/20 split of train trips."""
    t = load_trips(spark, data_dir).filter(col(TARGET).isNotNull())
    pred = 1000 * haversine(col(PICK[0]), col(PICK[1]), col(DROP[0]), col(DROP[1])) / 5 + 120
    part = F.when(md5_bucket(1001, col(KEY), 5) == 0, "holdout").otherwise("fit")
    return rmsle(t.select(part.alias("part"), pred.alias("pred"), col(TARGET)), "pred", TARGET, ["part"])


def _gby_name(stat: str, keys: list[str]) -> str:
    return f"{stat}-gby-{'&'.join(keys)}"


def group_speed_tables(train: DataFrame, folds: int | None = None) -> list[tuple[list[str], DataFrame]]:
    """The 14 group-statistic tables fitted on train trips, each with the columns that it joins on.

    With ``folds``, a trip's statistics come from the other folds' trips only, so that its own
    duration is not among them; without, every train trip counts towards its own groups."""
    wanted = [(keys, ["avg_speed_h"], 0) for keys in SPEED_ONLY_KEYS]
    wanted += [(keys, ["avg_speed_h", "avg_speed_m"], MIN_GROUP_TRIPS) for keys in SPEED_KEYS]
    wanted += [(keys, ["avg_speed_h", "log_trip_duration"], MIN_GROUP_TRIPS) for keys in DURATION_KEYS]
    out = []
    for keys, stats, least in wanted:
        means, size = {_gby_name(stat, keys): stat for stat in stats}, _gby_name("id", keys)
        if folds:
            table = other_fold_means(train, keys, "fold", folds, means, size)
        else:
            table = train.groupBy(*keys).agg(*[F.avg(stat).alias(name) for name, stat in means.items()],
                                             F.count(col(KEY)).alias(size))
        table = table.filter(col(size) >= least) if least else table.drop(size)
        out.append(([*keys, "fold"] if folds else keys, table))
    return out


def trip_features(trips: DataFrame, routes: DataFrame, k: int = 100, folds: int | None = None) -> DataFrame:
    """Full per-trip feature table for train and test trips.

    With ``folds``, trips get a ``fold`` column, and group statistics that leave out their own fold.

    The narrow train frame feeding the 14 group aggregates is materialised
    once; each aggregate is small (one row per group) and is joined back on its
    keys. One route is attached per trip (the first route file naming it), so
    the table keeps one row per trip.
    """
    cents = fit_centroids(trips, k)
    base = with_clusters(geo_calendar(trips), cents).select(
        "*",
        grid_round(col(PICK[0])).alias("pickup_lat_bin"), grid_round(col(PICK[1])).alias("pickup_long_bin"),
        grid_round(col(DROP[0])).alias("dropoff_lat_bin"), grid_round(col(DROP[1])).alias("dropoff_long_bin"),
    )
    keys = sorted({k_ for ks in SPEED_ONLY_KEYS + SPEED_KEYS + DURATION_KEYS for k_ in ks})
    if folds:
        base = base.withColumn("fold", trip_fold(folds))
        keys.append("fold")
    train = materialize(base.filter(col(TARGET).isNotNull()).select(
        KEY, *keys,
        speed(col("haversine_distance"), col(TARGET)).alias("avg_speed_h"),
        speed(col("manhattan_distance"), col(TARGET)).alias("avg_speed_m"),
        F.log1p(col(TARGET).cast("double")).alias("log_trip_duration"),
    ))
    out = base
    for ks, table in group_speed_tables(train, folds):
        out = out.join(table, ks, "left")
    first_route = routes.groupBy(KEY).agg(F.min_by(F.struct(*ROUTE_COLUMNS), col("source_file")).alias("__r"))
    out = out.join(first_route.select(KEY, *[F.col(f"__r.{c}").alias(c) for c in ROUTE_COLUMNS]), KEY, "left")
    return out


def taxi_trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances, bearing, calendar, clusters, 38 group statistics and route data per trip."""
    return trip_features(load_trips(spark, data_dir), read_table(spark, data_dir, "taxi_routes"))

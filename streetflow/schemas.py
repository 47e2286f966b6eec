"""Declared schemas of every input and of the main derived tables.

Sources are always read with these schemas so no job pays for inference and a
type change in the data fails loudly at the scan.
"""

from pyspark.sql import types as T

POSITIONS = T.StructType([
    T.StructField("time", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("angle", T.IntegerType()),
    T.StructField("type", T.StringType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("pos", T.DoubleType()),
    T.StructField("lane", T.StringType()),
    T.StructField("slope", T.IntegerType()),
])

VEHICLE_ELEMENT = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("_x", T.DoubleType()),
    T.StructField("_y", T.DoubleType()),
    T.StructField("_angle", T.DoubleType()),
    T.StructField("_type", T.StringType()),
    T.StructField("_speed", T.DoubleType()),
    T.StructField("_pos", T.DoubleType()),
    T.StructField("_lane", T.StringType()),
    T.StructField("_slope", T.DoubleType()),
])

TIMESTEPS = T.StructType([
    T.StructField("_time", T.DoubleType()),
    T.StructField("vehicle", T.ArrayType(VEHICLE_ELEMENT)),
])

ROAD_NODES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("type", T.StringType()),
])

ROAD_EDGES = T.StructType([
    T.StructField("from", T.StringType()),
    T.StructField("to", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
])

PLANNED_ROUTES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("edges", T.StringType()),
])

PLANNED_VEHICLES = T.StructType([
    T.StructField("depart", T.DoubleType()),
    T.StructField("id", T.StringType()),
    T.StructField("route", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("stops", T.ArrayType(T.StructType([
        T.StructField("busStop", T.StringType()),
        T.StructField("duration", T.DoubleType()),
    ]))),
])

COUNT_COLUMNS = ["rc_station", "year", "month", "day", "day_of_week",
                 "collection_interval", "data_interval", "class_f2", "class_f4"]

COUNT_RECORDS = T.StructType(
    [T.StructField(c, T.StringType()) for c in COUNT_COLUMNS]
    + [T.StructField(c, T.StringType())
       for c in ("lane_code", "functional_class", "source_file")])

COUNT_STATIONS = T.StructType([
    T.StructField("node_id", T.IntegerType()),
    T.StructField("rc_station", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("direction", T.StringType()),
    T.StructField("road_name", T.StringType()),
    T.StructField("segment_start", T.StringType()),
    T.StructField("segment_end", T.StringType()),
    T.StructField("segment_length", T.DoubleType()),
])

RATE_GROUPS = T.StructType([
    T.StructField("node_id", T.IntegerType()),
    T.StructField("simgrouping", T.StringType()),
])

WEEKDAY_PROFILE = T.StructType(
    [T.StructField("minute_of_day", T.IntegerType())]
    + [T.StructField(f"weekday_{d}", T.DoubleType()) for d in range(7)])

BUS_LINES = T.StructType([
    T.StructField("busroute", T.StringType()),
    T.StructField("active_hrs", T.ArrayType(T.IntegerType())),
    T.StructField("start_min", T.IntegerType()),
    T.StructField("stops", T.ArrayType(T.StringType())),
])

BUS_STOPS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("lane", T.StringType()),
])

TABLES = {
    "positions": POSITIONS,
    "timesteps": TIMESTEPS,
    "road_nodes": ROAD_NODES,
    "road_edges": ROAD_EDGES,
    "planned_routes": PLANNED_ROUTES,
    "planned_vehicles": PLANNED_VEHICLES,
    "count_records": COUNT_RECORDS,
    "count_stations": COUNT_STATIONS,
    "rate_groups": RATE_GROUPS,
    "weekday_profile": WEEKDAY_PROFILE,
    "bus_lines": BUS_LINES,
    "bus_stops": BUS_STOPS,
}

"""Traffic-count queries against expected-result SQL and exact cases."""

import pytest

from streetflow.operators import counts as tc
from streetflow.plans import counts
from tests.oracle import assert_matches

CASES = [
    ("run_clean_counts", counts.CLEAN_COUNTS_SQL),
    ("run_latest_counts", counts.LATEST_COUNTS_SQL),
    ("run_typed_counts_drop_malformed", counts.TYPED_COUNTS_SQL),
    ("run_traffic_count_rates", counts.TRAFFIC_COUNT_RATES_SQL),
    ("run_slot_coverage", counts.SLOT_COVERAGE_SQL),
    ("run_node_rates", counts.NODE_RATES_SQL),
    ("run_smooth_rates", counts.SMOOTH_RATES_SQL),
    ("run_relative_rates", counts.RELATIVE_RATES_SQL),
    ("run_expected_demand", counts.EXPECTED_DEMAND_SQL),
    ("run_source_coverage", counts.SOURCE_COVERAGE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("name,sql", CASES)
def test_count_queries_match_sql(spark, data_root, sf, name, sql):
    d = f"{data_root}/{sf}"
    assert_matches(getattr(counts, name)(spark, d), sql, d, rel=1e-9, abs_tol=1e-9)


def test_quarter_hour_parsing_and_rates(spark):
    raw = spark.createDataFrame(
        [(" S1 ", "2020", "1", "2", "3", "15", "8.3", "100", "1", "x", "y", "counts_2020.csv")],
        "rc_station string, year string, month string, day string, day_of_week string, "
        "collection_interval string, data_interval string, class_f2 string, class_f4 string, "
        "lane_code string, functional_class string, source_file string")
    stations = spark.createDataFrame([(7, "S1", 2020, "north", "r", "a", "b", 71.0)],
                                     "node_id int, rc_station string, year int, direction string, "
                                     "road_name string, segment_start string, segment_end string, "
                                     "segment_length double")
    row = tc.arrival_rates(raw, stations).first()
    assert (row.hour, row.minute, row.car_rate, row.bus_rate) == (8, 30, 2, 1)


def test_trailing_mean_of_four(spark):
    rows = [(1, 2020, 1, 1, 1, m * 15, float(v)) for m, v in enumerate([1, 2, 3, 4, 5])]
    per_node = spark.createDataFrame(rows, "node_id int, year int, month int, day int, hour int, "
                                           "minute int, lambda_car double")
    groups = spark.createDataFrame([], "node_id int, simgrouping string")
    out = tc.smooth_rates(per_node, groups).orderBy("totalmin").collect()
    assert [r.rate for r in out] == [1.0, 1.5, 2.0, 2.5, 3.5]
    assert out[0].simgrouping == "sgrp_1"

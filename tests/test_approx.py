"""Approximate distinct counts and quantiles within their stated error."""

from streetflow.plans import panel
from tests.oracle import duckdb_frame

KNOWN = panel.KNOWN_EDGE_GEOMETRY_SQL


def test_distinct_vehicles_per_edge_hour(spark, medium_dir):
    exact = duckdb_frame("WITH" + KNOWN + """
        SELECT regexp_replace(lane, '_[0-9]+$', '') AS edge, CAST(time // 86400 AS INTEGER) AS day,
               CAST((time % 86400) // 3600 AS INTEGER) AS hour, count(DISTINCT id) AS n
        FROM positions WHERE regexp_replace(lane, '_[0-9]+$', '') IN (SELECT edge FROM known_geometry)
        GROUP BY ALL""", medium_dir)
    got = panel.run_approx_vehicles_per_edge_hour(spark, medium_dir).toPandas()
    merged = exact.merge(got, on=["edge", "day", "hour"], how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    within = (merged["vehicles"] - merged["n"]).abs() <= 0.05 * merged["n"] + 1
    assert within.mean() >= 0.99
    assert (merged["vehicles"] >= 0).all()


def test_speed_quantiles_rank_error(spark, medium_dir):
    values = duckdb_frame("WITH" + KNOWN + """
        SELECT regexp_replace(lane, '_[0-9]+$', '') AS edge, speed FROM positions
        WHERE speed IS NOT NULL AND regexp_replace(lane, '_[0-9]+$', '') IN (SELECT edge FROM known_geometry)
        """, medium_dir)
    got = panel.run_approx_edge_speed_quantiles(spark, medium_dir).toPandas().set_index("edge")
    groups = values.groupby("edge")["speed"]
    assert set(got.index) == set(groups.groups)
    for edge, speeds in groups:
        n = len(speeds)
        row = got.loc[edge]
        assert row["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            below = (speeds <= row[col]).sum()
            assert abs(below - n * q) <= n * 0.01 + 1

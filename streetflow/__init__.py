"""streetflow: road-traffic analytics on Spark DataFrames.

The library turns simulated vehicle traces and a street-grid road network into
per-segment congestion panels, per-vehicle features, car-or-bus classifiers,
density forecasts, least-congested routes and demand profiles from roadside
counts.  Every operator is a plain ``DataFrame -> DataFrame`` function built on
Spark SQL and MLlib, so Catalyst plans the joins, aggregates and windows.
"""

__version__ = "0.1.0"

"""DataFrame operators grouped by subject: network, trace perturbation,
vehicles, edges, feature preparation, models, metrics, routing, summaries and
traffic counts."""

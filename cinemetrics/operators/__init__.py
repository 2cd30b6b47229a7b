"""Table-level operators: derivations, aggregations, rankings and report logic."""

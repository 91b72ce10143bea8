"""Table-level operators: activity and routing, features, regression, BOM explosion."""

"""DataFrame operators: capture, routing, graph reduction, ordered scans and statistics."""

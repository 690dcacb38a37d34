"""DataFrame operators: landing-file manifest, routing, warehouse checks and analytics."""

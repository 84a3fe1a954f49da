"""DataFrame operators: revenue, daily audit, quality checks, reports and models."""

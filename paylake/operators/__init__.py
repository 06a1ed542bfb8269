"""DataFrame operators: staging, fact, reports, dashboards, checks, tests,
analyses, approximate aggregates, graphs and scores."""

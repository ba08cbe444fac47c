"""DataFrame operators: extraction, audience reports, pattern mining, models, graphs."""

"""DataFrame → DataFrame operators: deduplication, labelling, breakdowns, statistics, sampling."""

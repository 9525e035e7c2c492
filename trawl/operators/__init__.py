"""DataFrame operators: relational, window, statistics, matrix, feature and model steps."""

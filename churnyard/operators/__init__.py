"""DataFrame transforms: silver cleaning, statistics, gold features, labels, checks, scoring."""

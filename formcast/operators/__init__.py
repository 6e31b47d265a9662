"""DataFrame operators: panel cleaning, lags, origins, names, sequences, checks, models."""

"""DataFrame operators for joins, profiling, statistical tests, data splits and feature engineering on ratings."""

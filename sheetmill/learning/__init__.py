"""Models that infer job settings, impute codes, score companies and cluster log messages."""

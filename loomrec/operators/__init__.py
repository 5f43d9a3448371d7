"""DataFrame-in, DataFrame-out operators: aggregates, similarity, CF, ALS, evaluation."""

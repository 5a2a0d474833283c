"""Models trained jointly on all symbols. Fitting runs Spark jobs; only parameters of bounded size are collected."""

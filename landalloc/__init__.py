"""Spark jobs that turn land-use model exports into matrices for a downscaling model.

Subpackages: ``functions`` (column expressions), ``sources`` (typed readers and CSV
output), ``operators`` (DataFrame-to-DataFrame steps), ``plans`` (one job per
question, taking a session and a data folder) and ``streaming`` (the same results
kept current while files arrive).
"""

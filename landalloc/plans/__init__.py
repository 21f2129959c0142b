"""One job per question, each taking ``(spark, data_folder)`` and returning a DataFrame."""

"""DataFrame -> DataFrame building blocks of the order, report, training and scoring jobs."""

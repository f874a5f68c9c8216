"""DataFrame -> DataFrame building blocks of the monitoring pipeline."""

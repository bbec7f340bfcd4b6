"""DataFrame -> DataFrame building blocks of the flight pipeline."""

"""DataFrame -> DataFrame building blocks of the load and of the reports."""

"""DataFrame -> DataFrame building blocks.  Column names default to the lab tables'."""

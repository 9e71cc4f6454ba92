"""Column expressions shared by the operators; all run inside the JVM except text.py's
Unicode normalisation, which is an Arrow-batched pandas UDF."""

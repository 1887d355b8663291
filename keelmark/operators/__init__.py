"""DataFrame transformations. They read no files and trigger no Spark jobs unless their docstring says so."""

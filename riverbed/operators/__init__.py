"""DataFrame -> DataFrame transforms built from Spark's relational operators."""

"""Column-level helpers: money arithmetic, calendar fields, display text and
repeatable random draws.  All of them build Spark expressions; none is a UDF."""

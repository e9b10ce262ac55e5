"""DataFrame operators that Spark lacks or that need special handling for data skew."""

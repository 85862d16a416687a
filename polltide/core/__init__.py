"""Domain-independent Spark utilities: joins, row numbering, quantiles and scratch tables."""

"""A relational replica of the warehouse, for dashboard tools that cannot connect to Spark."""

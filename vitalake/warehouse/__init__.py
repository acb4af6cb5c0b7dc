"""Star schema with eight conformed dimensions, six fact tables, validation and four denormalized views."""

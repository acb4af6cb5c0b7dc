"""Dashboard metrics computed from staged tables or views."""

"""Data quality reports. Issues are returned as rows rather than raised as exceptions."""

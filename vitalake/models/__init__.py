"""Feature tables and four models: excess mortality, forecasting, explanatory factors and segmentation."""

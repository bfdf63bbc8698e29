"""Models trained on sales data: forecasting, segmentation, recommendations and effect estimation."""

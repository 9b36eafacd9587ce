"""Models for demand forecasting, ride prediction and station clustering."""

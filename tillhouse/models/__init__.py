"""ML models for review sentiment, segmentation, repeat purchases, recommendations and forecasting."""

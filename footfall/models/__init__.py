"""Models trained on typed events: segmentation, prediction, recommendation and forecasting."""

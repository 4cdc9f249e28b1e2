"""Machine learning jobs that complement the static rules: scoring, calibration, segmentation and forecasting."""

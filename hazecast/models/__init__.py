"""Training, validation and inference for the 24-hour PM2.5 forecaster."""

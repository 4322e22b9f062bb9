"""Object detector training, tuning and inference."""

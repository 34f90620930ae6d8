"""Training, calibration, tuning and persistence of Spark classifiers."""

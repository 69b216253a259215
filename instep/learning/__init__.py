"""Models trained on library and log data, each with an evaluation metric."""

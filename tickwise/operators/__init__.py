"""DataFrame -> DataFrame operators on bar panels, predictions and folds."""

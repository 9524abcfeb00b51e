"""Binary classifiers and hyperparameter tuning. Models add ``score`` and ``predicted`` columns."""

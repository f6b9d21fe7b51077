"""Models trained on session data. Predictive models are evaluated on a later holdout period."""

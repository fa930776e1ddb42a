"""Predictive models, each trained on historical data and evaluated on a holdout period."""

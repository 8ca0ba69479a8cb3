"""The late-risk model: training, scoring, evaluation, alerts and explanations."""

"""Evaluation metrics, computed per group so that many models can be evaluated in one scan."""

"""Fit, tune, inspect and apply offer response models."""

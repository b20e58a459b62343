"""Learned models and fitted statistics; only model-sized results reach the driver."""

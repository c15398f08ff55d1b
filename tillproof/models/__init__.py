"""Modelling jobs: forecasting, scoring, record linkage, segmentation and fee estimation."""

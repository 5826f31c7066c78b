"""Forecasting, scoring and segmentation models.

Each predictive model trains only on data before a cutoff date and reports the actual outcome alongside its
prediction. A past cutoff produces a backtest; using today as the cutoff produces a regular prediction.
"""

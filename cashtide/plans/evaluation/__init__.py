"""Evaluation of the forecast and the revenue plan against actuals."""

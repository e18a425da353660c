"""Models trained on the ledger to complement the rule-based forecast.

Features are built with aggregations and joins, and models are fitted with MLlib or by aggregation.
Only coefficients are collected to the driver, and scoring uses plain SQL expressions.
"""

"""Regression models: lasso on MLlib or in closed form, boosted trees on MLlib or per group."""

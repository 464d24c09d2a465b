"""Statistical models for registry imputation, neighbourhood clustering and bed forecasting."""

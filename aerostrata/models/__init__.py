"""Models trained on warehouse data for prediction, imputation and pattern discovery."""

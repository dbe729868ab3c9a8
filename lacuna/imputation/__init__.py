"""Three imputation methods and their evaluation on masked values."""

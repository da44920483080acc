"""Models trained on the stored tables to impute missing values and prioritise API calls."""

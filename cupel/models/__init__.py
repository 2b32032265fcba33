"""Models trained on stored profiles to impute missing values and rank suspicious rows."""

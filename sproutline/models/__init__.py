"""Statistical models of growth, fitted on the whole cohort."""

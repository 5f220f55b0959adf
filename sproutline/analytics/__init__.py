"""Research tables and programme statistics over the validated cohort."""

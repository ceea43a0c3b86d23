"""Jobs that evaluate served models' predictions against ground-truth labels."""

"""Jobs and reports for actual versus planned headcount."""

"""Payment volume views: actual vs. forecast and plan."""

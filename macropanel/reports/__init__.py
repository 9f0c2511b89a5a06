"""The eight standard reports and the dashboard's JSON feeds."""

"""Pipeline from the raw register export to the cleaned fact table and its standard reports."""

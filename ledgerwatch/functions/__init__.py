"""Column expressions shared by rules, features and reports. All use only built-in Spark functions."""

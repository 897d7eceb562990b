"""End-to-end jobs over a folder of tables, and the study's rule set."""

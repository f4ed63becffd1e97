"""Column tests, audits and profiles of the stage tables and the warehouse."""

"""Audits that find discrepancies between the change feed, the tables rebuilt from it and the source."""

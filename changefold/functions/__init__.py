"""Composable scalar SQL expression strings that use only Spark built-ins and need no Python worker."""

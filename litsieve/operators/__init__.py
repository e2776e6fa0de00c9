"""Composable DataFrame transformations used by jobs and queries."""

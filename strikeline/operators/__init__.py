"""Composable DataFrame transformations for long-format tables containing multiple symbols."""

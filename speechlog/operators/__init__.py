"""Composable DataFrame transformations that write no output of their own."""

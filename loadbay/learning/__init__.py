"""Models for imputing missing order values and supporting loader operations."""

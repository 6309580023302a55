"""Input readers with schema enforcement, and storage for results."""

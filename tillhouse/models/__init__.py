"""Models for retention and planning, each backtested on held-out sales."""

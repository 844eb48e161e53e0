"""Text scoring with an n-gram language model."""

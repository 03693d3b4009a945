"""Models and jobs of the four flows."""

"""Features and models for predictive maintenance and energy management."""

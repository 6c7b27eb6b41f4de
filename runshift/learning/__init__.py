"""Models trained on trial migrations and past migrations."""

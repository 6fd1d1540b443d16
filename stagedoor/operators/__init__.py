"""DataFrame → DataFrame operators over a ``Tables`` catalog."""

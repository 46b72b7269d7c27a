"""Read-only monitoring reports for feed operators."""

"""Dashboard service access: configuration, authentication, API client and request journal."""

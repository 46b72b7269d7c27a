"""Landing zones and parsers that convert their files into typed records."""
